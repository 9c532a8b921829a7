"""Quality rules that reject highly repetitive documents.

A word-level suffix array finds every maximal repeat in a document, regardless of its length or
position. Documents are evaluated independently, so the job is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    greatest,
    lit,
    regexp_count,
    size,
    split,
)

from glyphtide.llm.arrays import Words, bounded_slices, sums
from glyphtide.llm.columns import WORD_PATTERN, let, text_or_empty, with_fields
from glyphtide.llm.suffix_array import repeat_lengths
from glyphtide.schemas import to_ddl

_METRICS_SCHEMA = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_repeat_words": "bigint",
    "n_covered_words": "bigint",
    "longest_repeat": "bigint",
    "repeat_spans": "array<struct<start: bigint, end: bigint>>",
}
# Small enough for the sorts to fit in the CPU cache.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for accepting a document. Lengths are in words and all limits are inclusive.

    The base rules require at least ``min_words`` words, with at most ``max_phrase_percent`` of them
    in repeats of ``phrase_words`` or more. The passage rules limit repeats of ``passage_words`` or
    more to ``max_covered_fraction`` of the document, and any single repeat to ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 100


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document.

    - ``n_words``, ``word_chars``: the word count and the total code points in those words.
    - ``n_repeat_words``: the number of words in repeated phrases, including first occurrences.
    - ``repeat_spans``: the union of all repeated passages, as end-exclusive word offsets;
      ``n_covered_words`` and ``covered_fraction`` give its size.
    - ``longest_repeat``: the length in words of the longest repeat. Occurrences may overlap.
    - ``base_failed``: whether any base rule failed. ``kept``: whether all rules passed.

    Word matching is case-sensitive. Null text is treated as empty, so its metrics are 0 and it is
    rejected as too short. Text is never truncated. Only ``text`` is read, so duplicate rows get
    identical results and nulls in other columns are preserved.
    """

    @arrow_udf(to_ddl(_METRICS_SCHEMA))
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in bounded_slices(texts, _SLICE_BYTES):
                yield _compute_metrics(Words.of(texts[chunk]), rules)

    n_words = col("n_words")
    covered_fraction = col("n_covered_words") / greatest(n_words, lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    passages_failed = (covered_fraction > rules.max_covered_fraction) | (
        col("longest_repeat") > rules.max_repeat_words
    )
    return with_fields(docs, metrics_udf(text_or_empty()), _METRICS_SCHEMA).withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & ~passages_failed,
        }
    )


def symbol_count(text: Column) -> Column:
    """Count characters that are common in markup but rare in prose."""
    return regexp_count(text, lit("[#*$%&|<>]")).cast("bigint")


def repeated_line_count(text: Column) -> Column:
    """Count lines that contain a word and duplicate an earlier line in the same text."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: size(arr) - size(array_distinct(arr))).cast("bigint")


def _compute_metrics(words: Words, rules: RepetitionRules) -> pa.StructArray:
    offsets = words.offsets
    lengths = repeat_lengths(words.codes, offsets)
    n_words = np.diff(offsets)
    word_chars = sums(pc.utf8_length(words.distinct).to_numpy()[words.codes], offsets)
    n_repeat_words, _ = _merge_repeat_spans(lengths, offsets, rules.phrase_words)
    n_covered_words, spans = _merge_repeat_spans(lengths, offsets, rules.passage_words)
    longest_repeat = np.maximum.reduceat(np.append(lengths, 0), offsets[:-1]) * (
        n_words > 0
    )
    metrics = [
        n_words,
        word_chars,
        n_repeat_words,
        n_covered_words,
        longest_repeat,
        spans,
    ]
    return pa.StructArray.from_arrays(metrics, list(_METRICS_SCHEMA))


def _merge_repeat_spans(
    lengths: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge repeats of ``min_length`` or more; return each text's covered word count and spans."""
    # A repeat is not maximal if it is a suffix of the repeat starting one word earlier.
    is_maximal = lengths >= np.append(0, lengths[:-1])
    starts = np.flatnonzero(is_maximal & (lengths >= min_length))
    ends = starts + lengths[starts]
    text_ids = np.searchsorted(offsets, starts, side="right") - 1

    # Maximal repeats never nest, so spans sorted by start are also sorted by end.
    is_new = np.ones(len(starts), bool)
    is_new[1:] = (starts[1:] > ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = starts[is_new]
    ends = ends[np.roll(is_new, -1)]
    text_starts = offsets[text_ids[is_new]]

    span_offsets = np.searchsorted(starts, offsets)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return sums(ends - starts, span_offsets), pa.ListArray.from_arrays(
        span_offsets, spans
    )
