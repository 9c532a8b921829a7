"""Run a built-in corpus job on a directory of tables and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from glyphtide.llm import jobs
from glyphtide.session import build_session
from glyphtide.sources.parquet import write_table

JOBS = (
    jobs.ngram_scores,
    jobs.token_counts,
    jobs.repetition_quality,
    jobs.piece_segmentations,
    jobs.near_duplicates,
    jobs.line_dedup,
    jobs.license_scan,
    jobs.top_k_search,
    jobs.secret_scan,
    jobs.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.job.__name__)
    result_df = write_table(args.job(spark, args.data_dir), args.output)
    print(f"{result_df.count()} rows written to {args.output}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m glyphtide.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        job_parser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        job_parser.add_argument(
            "--data-dir", required=True, help="the folder that holds the tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    return parser
