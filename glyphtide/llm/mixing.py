"""Mix corpus sources to target weights by upsampling and downsampling documents.

``source_sizes`` aggregates each source, ``plan_mix`` converts weights to sampling rates, and
``mix`` resamples the documents. Sources are never collected to the driver, so this scales to
millions of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
)

from glyphtide.functions.draws import DEFAULT_SEED, draw
from glyphtide.functions.numeric import finite_or_null, safe_divide
from glyphtide.llm.columns import text_or_empty, word_count
from glyphtide.operators import ordered
from glyphtide.operators.joins import join_group_summary
from glyphtide.sources.scratch import materialize


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Aggregate ``n_docs`` and ``source_size`` per ``source``, including the null source.

    ``size`` is the document size expression and defaults to the word count. Nulls count as 0.
    """
    size = word_count(text_or_empty()) if size is None else size
    return docs.groupBy("source").agg(
        count("*").alias("n_docs"), coalesce(F.sum(size), lit(0)).alias("source_size")
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``weights``, sorting sources by code point, nulls last."""
    ranked = ordered.with_running_aggregates(
        sources.select(
            "source", "n_docs", "source_size", isnull("source").alias("unnamed")
        ),
        {"place": ordered.row_number()},
        order=["unnamed", "source"],
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", lit(list(weights))[weight_index]).drop(
        "unnamed", "place"
    )


def plan_mix(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add ``target`` and ``rate`` to ``source_sizes`` output that has a ``weight`` column.

    Allocates ``budget`` times the total size in proportion to weight. Each target is capped at
    ``max_rate`` times the source size, and the excess is redistributed to uncapped sources. If all
    sources are capped, the mix falls short of the budget. Empty sources and sources without a
    finite positive weight get a target of 0.
    """
    sources = materialize(sources)
    weight = greatest(finite_or_null(col("weight").cast("double")), lit(0.0))
    max_size = col("source_size") * float(max_rate)

    # Water-filling: size_per_weight never decreases, so this converges once no new source is capped.
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_size <= weight * size_per_weight
        n_capped, total, capped_size, free_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, max_size).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not free_weight:
            break
        size_per_weight = max(
            size_per_weight, (budget * total - capped_size) / free_weight
        )
        prev_n_capped = n_capped

    target = least(max_size, weight * size_per_weight)
    rate = least(
        coalesce(safe_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return sources.withColumns({"target": target, "rate": rate})


def mix(docs: DataFrame, plan: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Emit ``floor(rate)`` copies of each document, plus one with probability ``rate % 1``.

    Adds a 1-based ``copy_no``. The extra copy is sampled by hashing ``seed``, ``source`` and
    ``doc_id``, so it is deterministic across reruns and task retries. Rows with equal keys,
    including nulls, get the same number of copies. The text is not inspected. Sources missing from
    the plan are dropped.
    """
    wrapped = docs.drop("copy_no").select(struct("*").alias("doc"), "source", "doc_id")
    rates = plan.select("source", "n_docs", "rate")
    docs_with_rates = join_group_summary(wrapped, rates, ["source"], "n_docs", "doc_id")

    uniform = shiftrightunsigned(draw("mix", seed, "source", "doc_id"), 11) / float(
        1 << 53
    )
    n_copies = floor("rate").cast("int") + (uniform < col("rate") % 1).cast("int")
    copy_numbers = when(n_copies > 0, sequence(lit(1), n_copies))
    return docs_with_rates.select("doc.*", explode(copy_numbers).alias("copy_no"))
