"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from glyphtide.sources import scratch

# A key is hot if it has more than 1/N of the rows, so there are always fewer than N hot keys.
HOT_KEY_SALT_BUCKETS = 10_000


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    id_col: str = "sample_id",
) -> DataFrame:
    """Inner-join ``df`` to a ``summary`` with one row per group, using null-safe key equality.

    ``size`` names the summary column holding each group's row count. A small summary is broadcast.
    Otherwise, hot keys are salted by ``id_col`` into a number of buckets proportional to the
    group size, and their summary rows are replicated for each bucket.
    """
    summary = scratch.materialize(summary)
    group_count, row_count = summary.agg(count("*"), F.sum(size)).first()
    if group_count <= scratch.BROADCAST_ROWS:
        return _join_null_safe(df, broadcast(summary), keys, "inner")

    n_buckets = ceil(col(size) / (row_count // HOT_KEY_SALT_BUCKETS + 1))
    hot_keys = summary.select(*keys, n_buckets.alias("_pieces")).filter("_pieces > 1")
    salted_rows = _join_null_safe(df, broadcast(hot_keys), keys, "left").withColumn(
        "_salt", pmod(xxhash64(id_col), coalesce("_pieces", lit(1)))
    )
    salted_summary = summary.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    joined = _join_null_safe(salted_rows, salted_summary, [*keys, "_salt"], "inner")
    return joined.drop("_salt", "_pieces")
