"""Deterministic pseudorandom numbers.

Values come from hashing a row's key rather than from ``rand()``, so they are stable across file
layouts, clusters, and task retries after executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    greatest,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from glyphtide.functions.numeric import ColumnOrName, as_column

DEFAULT_SEED = 42

# Each round swaps about half of the indices, so roughly one in a million is never swapped.
_SHUFFLE_ROUNDS = 20


def draw(salt: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash the key columns to a uniform 64-bit integer. Different salts give independent values.

    The hash is injective in its last argument if that is a bigint, so distinct ids never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def percent_bucket(id_col: ColumnOrName) -> Column:
    """Hash the decimal id to a bucket from 0 to 99, reproducible in any system with MD5."""
    hash_prefix = substring(md5(as_column(id_col).cast("string")), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("bigint") % 100).cast("int")


def portable_sort_key(id_col: ColumnOrName, seed: int) -> Column:
    """Return the MD5 hex digest of ``<id>:<seed>``, a sort key other systems can reproduce."""
    return md5(concat(as_column(id_col).cast("string"), lit(f":{seed}")))


def with_permuted(
    df: DataFrame, index_col: str, domain_size: int, seed: int, variant: ColumnOrName
) -> DataFrame:
    """Permute ``index_col`` over ``[0, domain_size)``, using one permutation per ``variant``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up all indices
    and swaps each pair with probability 1/2. A row's new index doesn't depend on any other row.
    """
    modulus = lit(max(domain_size, 1))
    for round_no in range(_SHUFFLE_ROUNDS):
        round_key = shiftrightunsigned(draw(f"pairs {round_no}", seed, variant), 1)
        partner_index = pmod(round_key - col(index_col), modulus)
        should_swap = xxhash64(round_key, greatest(index_col, partner_index)) < 0
        df = df.withColumn(
            index_col, when(should_swap, partner_index).otherwise(col(index_col))
        )
    return df
