"""The command line: one command for each job of the pipeline."""

import argparse
import json
import logging
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from glyphtide.functions.draws import DEFAULT_SEED
from glyphtide.learning import scoring
from glyphtide.learning.trainer import Challenger, Trainer, build_round_report
from glyphtide.operators import compaction, health, publishing
from glyphtide.pipeline import Pipeline
from glyphtide.plans.catalog import JOBS
from glyphtide.schemas import (
    IMAGE_TOPIC,
    IMAGES_SCHEMA,
    INGEST_DATE,
    MAIN_MODEL,
    to_ddl,
)
from glyphtide.session import build_session
from glyphtide.sources.parquet import from_tuples, write_table
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.topics import START_OFFSETS_SCHEMA, FolderTopic, KafkaTopic
from glyphtide.sql.console import DEFAULT_LIMIT, DEFAULT_VIEW, SqlConsole
from glyphtide.sql.reports import NAMED_QUERIES
from glyphtide.streaming.ingest import DeduplicatingIngest, Ingest, ValidatingIngest
from glyphtide.streaming.live_monitor import Report

Arguments = argparse.Namespace

_INGEST_CLASSES = {
    "all": Ingest,
    "valid": ValidatingIngest,
    "distinct": DeduplicatingIngest,
}


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish randomly drawn images to the topic."""
    sender = publishing.ImageProducer(
        _read_images(spark, args.images), _build_pipeline(spark, args).topic, args.seed
    )
    default_interval = 1 if args.count is None else 0
    with _shutdown_event() as stop:
        sender.run(
            args.count,
            default_interval if args.interval is None else args.interval,
            stop,
        )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the stored table."""
    start = args.start
    if isinstance(start, dict):
        start = from_tuples(spark, START_OFFSETS_SCHEMA, start.items())
    pipeline = _build_pipeline(spark, args)
    job = pipeline.ingest(start, args.max_records)
    if args.once:
        job.drain()
    else:
        with _shutdown_event() as stop, job.running(args.interval) as query:
            _await_shutdown(stop, pipeline, query)


def report(spark: SparkSession, args: Arguments) -> None:
    """Report messages produced, rows persisted and latency, once."""
    topic = _build_pipeline(spark, args).topic
    now = args.now or datetime.now(UTC)
    _show(health.report(topic, _table(spark, args), now))


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Print progress, throughput and latency as JSON every ten seconds, until a reset."""
    pipeline = _build_pipeline(spark, args)
    folder = pipeline.folder

    def show(reading: Report) -> None:
        print(json.dumps(reading, default=str), flush=True)
        if pipeline.folder != folder:
            stop.set()

    with _shutdown_event() as stop:
        pipeline.monitor.watch(stop, show)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a canned query, or one of your own, over the stored table."""
    images = _read_images(spark, args.images) if args.images else None
    console = SqlConsole(_table(spark, args), images, args.view)
    _show(console.run(args.query, dict(args.param), args.limit), args.limit)


def train(spark: SparkSession, args: Arguments) -> None:
    """Fine-tune the champion on new rows, and promote the result if it is better."""
    trainer = Trainer(
        _build_pipeline(spark, args).registry,
        args.model,
        force_training=args.force_training,
        force_promotion=args.force_promotion,
        max_rows=args.max_rows,
    )
    _show_round(spark, trainer.run_round(_table(spark, args).read()))


def bootstrap(spark: SparkSession, args: Arguments) -> None:
    """Ingest the whole topic, train a first model and make it champion."""
    _show_round(spark, _build_pipeline(spark, args).bootstrap())


def learn(spark: SparkSession, args: Arguments) -> None:
    """Ingest and retrain together, without end."""
    pipeline = _build_pipeline(spark, args)
    with _shutdown_event() as stop, pipeline.learning(args.interval) as queries:
        _await_shutdown(stop, pipeline, *queries)


def versions(spark: SparkSession, args: Arguments) -> None:
    """List a model's newest versions with their stages and runs."""
    lineage = _build_pipeline(spark, args).registry.model(args.model).lineage()
    _show(lineage.orderBy("version_no", ascending=False), args.limit)


def score(spark: SparkSession, args: Arguments) -> None:
    """Classify every stored row with the champion, into a new table."""
    champion = _build_pipeline(spark, args).registry.model(args.model).serving()
    if champion is None:
        raise ValueError(f"model {args.model!r} has no champion that can be loaded")
    write_table(scoring.score_rows(_table(spark, args).read(), champion), args.output)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the stored table's small files. The ingest can keep running."""
    table = _build_pipeline(spark, args).table
    if args.report:
        _show(
            compaction.compact_and_report(table).orderBy(INGEST_DATE, ascending=False)
        )
    else:
        compaction.compact(table)


def rebuild(spark: SparkSession, args: Arguments) -> None:
    """Fill a new root from the topic, and from a table that lost its checkpoint if given."""
    pipeline = _build_pipeline(spark, args)
    if args.table:
        pipeline.recover(_table(spark, args))
    else:
        pipeline.rebuild()


def inventory(spark: SparkSession, args: Arguments) -> None:
    """Count what the topic, the table and the registry hold."""
    _show(_build_pipeline(spark, args).inventory())


def reset(spark: SparkSession, args: Arguments) -> None:
    """Start over with an empty topic, table and registry. The old files stay where they are."""
    _build_pipeline(spark, args).reset(args.keep_topic)


def job(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job over a folder of exported tables."""
    result = JOBS[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        _show(result, args.limit)


@contextmanager
def _shutdown_event() -> Iterator[threading.Event]:
    """An event that Ctrl+C or SIGTERM sets, instead of breaking into a call to Spark."""
    stop = threading.Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    handlers = {
        number: signal.signal(number, lambda *_: stop.set()) for number in stop_signals
    }
    try:
        yield stop
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)


def _await_shutdown(
    stop: threading.Event, pipeline: Pipeline, *queries: StreamingQuery
) -> None:
    """Wait for ``stop`` or a reset, or raise the error of a query that fails before."""
    folder = pipeline.folder
    while not stop.wait(1) and pipeline.folder == folder:
        for query in queries:
            if error := query.exception():
                raise error


def _build_pipeline(spark: SparkSession, args: Arguments) -> Pipeline:
    if args.brokers:
        topic = KafkaTopic(spark, args.brokers, args.topic)
    else:
        path = args.topic_path or f"{args.root}/topic"
        topic = FolderTopic(
            spark, path, args.topic, segment_records=args.segment_records
        )
    return Pipeline(topic, args.root, _INGEST_CLASSES[args.store], args.history)


def _table(spark: SparkSession, args: Arguments) -> SampleTable:
    own = _build_pipeline(spark, args).table
    return SampleTable(spark, args.table, own.schema) if args.table else own


def _read_images(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(IMAGES_SCHEMA)).parquet(path)


def _show(rows: DataFrame, limit: int = DEFAULT_LIMIT) -> None:
    rows.show(limit, truncate=40)


def _show_round(spark: SparkSession, challenger: Challenger | None) -> None:
    if challenger is None:
        print("Too few new rows; nothing was trained.")
    else:
        _show(build_round_report(spark, challenger).drop("weights"))


def _start_offsets(text: str) -> str | dict[int, int]:
    if text in ("earliest", "latest"):
        return text
    pairs = (pair.split("=") for pair in text.split(","))
    return {int(partition): int(offset) for partition, offset in pairs}


def _parameter(text: str) -> tuple[str, Any]:
    """``name=value``, where the value is JSON if it can be read as such, else text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _option_group(*flags: str, **options: Any) -> argparse.ArgumentParser:
    group = argparse.ArgumentParser(add_help=False)
    group.add_argument(*flags, **options)
    return group


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets ``command`` to the function that carries it out."""
    pipeline = _option_group("--root", required=True, help="the pipeline's folder")
    pipeline.add_argument("--topic", default=IMAGE_TOPIC, help="the topic's name")
    source = pipeline.add_mutually_exclusive_group()
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument(
        "--topic-path", help="a topic kept as Parquet (default: ROOT/topic)"
    )
    pipeline.add_argument(
        "--segment-records",
        type=int,
        default=FolderTopic.segment_records,
        help="the most records in one file of a Parquet topic",
    )
    pipeline.add_argument(
        "--store",
        choices=_INGEST_CLASSES,
        default="all",
        help="which messages the table holds",
    )
    pipeline.add_argument(
        "--history", help="an older table that the stored table continues"
    )
    table = _option_group(
        "--table", help="a stored table to read other than the pipeline's own"
    )
    model = _option_group(
        "--model", default=MAIN_MODEL, help="the model's name in the registry"
    )
    limit = _option_group(
        "--limit", type=int, default=DEFAULT_LIMIT, help="rows to show"
    )

    parser = argparse.ArgumentParser(prog="glyphtide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser, **options: Any
    ) -> Callable:
        about = {"help": command.__doc__, "description": command.__doc__}
        own = commands.add_parser(command.__name__, parents=parents, **about, **options)
        own.set_defaults(command=command)
        return own.add_argument

    option = add(publish, pipeline)
    option(
        "--images", required=True, help="a Parquet table of image_id, pixels and label"
    )
    option("--count", type=int, help="the number of messages (default: without end)")
    option(
        "--interval",
        type=float,
        help="seconds between them (default: 0, or 1 without end)",
    )
    option(
        "--seed", type=int, default=DEFAULT_SEED, help="the same seed repeats the draws"
    )

    option = add(ingest, pipeline)
    option(
        "--start",
        type=_start_offsets,
        default="earliest",
        help="earliest, latest or 0=17,1=5",
    )
    option("--max-records", type=int, help="the largest micro-batch")
    option(
        "--interval",
        type=float,
        default=0,
        help="the least seconds between micro-batches",
    )
    option("--once", action="store_true", help="stop when the topic is drained")

    option = add(report, pipeline, table)
    option(
        "--now",
        type=_moment,
        help="the report's time in ISO format, UTC unless it has a zone",
    )
    add(monitor, pipeline)

    option = add(sql, pipeline, table, limit)
    option(
        "query",
        nargs="?",
        default="summary",
        help=f"SQL, or one of: {', '.join(NAMED_QUERIES)}",
    )
    option(
        "--param",
        type=_parameter,
        action="append",
        default=[],
        help="name=value for :name",
    )
    option("--view", default=DEFAULT_VIEW, help="the stored table's name in SQL")
    option("--images", help="a source collection to expose as digit_images")

    option = add(train, pipeline, table, model)
    option(
        "--force-training", action="store_true", help="train on however few new rows"
    )
    option(
        "--force-promotion", action="store_true", help="promote whatever the accuracy"
    )
    option(
        "--max-rows", type=int, help="take only about this many of the oldest new rows"
    )

    add(bootstrap, pipeline)
    option = add(learn, pipeline)
    option(
        "--interval",
        type=float,
        default=0,
        help="the least seconds between training rounds",
    )
    add(versions, pipeline, model, limit)
    add(score, pipeline, table, model)("--output", required=True, help="where to write")
    add(compact, pipeline)(
        "--report", action="store_true", help="show totals and files per date"
    )
    add(rebuild, pipeline, table)
    add(inventory, pipeline)
    option = add(reset, pipeline)
    option(
        "--keep-topic",
        action="store_true",
        help="leave the topic, to be ingested again",
    )

    listing = [
        f"  {name}\n      {run.__doc__.splitlines()[0]}" for name, run in JOBS.items()
    ]
    epilog = "\n".join(["jobs:", *listing])
    option = add(
        job, limit, epilog=epilog, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    option("name", choices=JOBS, metavar="NAME", help="one of the jobs below")
    option("--data-dir", required=True, help="the folder of exported tables")
    option("--output", help="write the whole result here instead of showing it")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command, and return the exit status. Ctrl+C stops an endless one cleanly."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"glyphtide {args.command.__name__}"
    )
    try:
        args.command(spark, args)
    except (PySparkException, OSError, RuntimeError, ValueError) as error:
        print(error, *getattr(error, "__notes__", []), sep="\n", file=sys.stderr)
        return 1
    return 0
