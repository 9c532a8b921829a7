"""Sample, split and shuffle rows for training.

Results are deterministic for the same rows and seed, regardless of file layout, cluster size or
task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    some,
    when,
)

from glyphtide.functions.draws import (
    DEFAULT_SEED,
    draw,
    percent_bucket,
    portable_sort_key,
    with_permuted,
)
from glyphtide.functions.numeric import safe_divide
from glyphtide.functions.pixels import (
    FINGERPRINT_COLUMNS,
    image_fingerprint,
    is_complete,
    pack_pixels,
)
from glyphtide.operators import ordered
from glyphtide.operators.joins import join_group_summary
from glyphtide.sources.parquet import read_or_empty
from glyphtide.sources.scratch import cached, materialize

TRAIN_PERCENT = 80
BATCH_SIZE = 32


def side(is_train: Column) -> Column:
    """Return the ``side`` column: 'train' where ``is_train`` is true, otherwise 'test'."""
    return when(is_train, "train").otherwise("test").alias("side")


def sizes(df: DataFrame, is_train: Column) -> tuple[int, int]:
    """Return the training and test row counts."""
    train_count, row_count = df.agg(count_if(is_train), count("*")).first()
    return train_count, row_count - train_count


def train_size(row_count: int) -> int:
    """Return the training set size for an exact split of ``row_count`` rows."""
    return row_count * TRAIN_PERCENT // 100


def exact_train_condition(df: DataFrame, seed: int = DEFAULT_SEED) -> Column:
    """Return a condition matching exactly ``train_size`` randomly chosen rows.

    It selects the rows with the lowest random keys. Only the cutoff key has to be found, so the
    rows are neither sorted nor shuffled. The ids are scanned several times, so cache them.
    """
    random_key = draw("split", seed, "sample_id")
    random_keys = df.select(random_key.alias("draw"))
    cutoff = ordered.select_by_rank(random_keys, "draw", train_size)
    return lit(False) if cutoff is None else random_key < cutoff


def write_exact_split(
    df: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Write the ``side=train`` and ``side=test`` partitions to a new ``output_dir`` in one pass."""
    with cached(df.select("sample_id")) as ids:
        is_train = exact_train_condition(ids, seed)
    df.select("*", side(is_train)).write.partitionBy("side").parquet(output_dir)
    spark, schema = df.sparkSession, dict(df.dtypes)
    train_df = read_or_empty(spark, f"{output_dir}/side=train", schema)
    return train_df, read_or_empty(spark, f"{output_dir}/side=test", schema)


def train_condition_by_id(id_column: str = "sample_id") -> Column:
    """Return a condition matching about 80% of ids. Assignments are stable as the table grows."""
    return percent_bucket(id_column) < TRAIN_PERCENT


def train_condition_by_image(seed: int = DEFAULT_SEED) -> Column:
    """Return a condition matching about 80% of image fingerprints. Duplicates share a split."""
    return (
        pmod(draw("image split", seed, *FINGERPRINT_COLUMNS), lit(100)) < TRAIN_PERCENT
    )


def with_image_first_id(df: DataFrame) -> DataFrame:
    """Add ``image_first_id``: the lowest id among rows with the same ``FINGERPRINT_COLUMNS``."""
    image_summaries = df.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("sample_id").alias("image_first_id"), count("*").alias("image_rows")
    )
    return join_group_summary(
        df, image_summaries, FINGERPRINT_COLUMNS, size="image_rows"
    )


def split_by_image(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each row's ``image_first_id`` and ``side``. Pixels are read once and not shuffled."""
    fingerprints = materialize(df.select("sample_id", *image_fingerprint()))
    split_column = side(train_condition_by_image(seed))
    return with_image_first_id(fingerprints).select(
        "sample_id", "image_first_id", split_column
    )


def measure_leakage(df: DataFrame, is_train: Column) -> DataFrame:
    """Count the test rows per label whose image also appears in the training set."""
    fingerprinted = df.select(*image_fingerprint(), "label", is_train.alias("trains"))
    per_label = fingerprinted.groupBy(*FINGERPRINT_COLUMNS, "label").agg(
        count_if(~col("trains")).alias("test_rows"), some("trains").alias("trains")
    )
    # Each image has at most one row per label here, however many duplicates were sent.
    in_train_set = some("trains").over(Window.partitionBy(*FINGERPRINT_COLUMNS))
    return (
        per_label.withColumn(
            "leaked_rows", when(in_train_set, col("test_rows")).otherwise(0)
        )
        .groupBy("label")
        .agg(
            F.sum("test_rows").alias("test_rows"),
            F.sum("leaked_rows").alias("leaked_rows"),
        )
        .filter("test_rows > 0")
        .withColumn("leaked_share", safe_divide("leaked_rows", "test_rows"))
    )


def assign_mini_batches(
    df: DataFrame, epochs: int, batch_size: int = BATCH_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign rows to new random batches for each epoch. Only an epoch's last batch can be partial.

    The ids are indexed in one shuffle, and each epoch only permutes those indices.
    """
    ids = materialize(df.select("sample_id"))
    row_count = ids.count()
    indexed_ids = ordered.with_random_slots(ids, "sample_id", row_count, seed)
    epoch_rows = indexed_ids.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    permuted = with_permuted(epoch_rows, "slot", row_count, seed, variant="epoch")
    return permuted.selectExpr(
        "epoch", "sample_id", f"slot DIV {batch_size} AS batch_no"
    )


def random_sample(df: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``size`` rows, ranked by ``place``. A smaller sample is a prefix of a larger one."""
    order = ["draw", "sample_id"]
    sampled = (
        df.withColumn("draw", portable_sort_key("sample_id", seed))
        .orderBy(*order)
        .limit(size)
    )
    rank = row_number().over(Window.orderBy(*order))
    return sampled.select(rank.alias("place"), *df.columns)


def training_matrix(samples: DataFrame) -> DataFrame:
    """Return complete rows as 32-bit ``features`` and a 64-bit ``target`` for tensor conversion."""
    return samples.filter(is_complete()).select(
        "sample_id",
        pack_pixels("float").alias("features"),
        col("label").cast("bigint").alias("target"),
    )
