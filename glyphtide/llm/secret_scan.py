"""Detect passwords, keys and tokens in text using known formats and entropy.

Known formats are always reported. In addition, every long run of a single character class is a
candidate, which is reported if any sliding window reaches the entropy threshold and it is not
allow-listed. The scan is a single per-row expression, so it requires no shuffle.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from glyphtide.llm.columns import let, running, text_or_empty, with_fields


@dataclass(frozen=True)
class SecretFormat:
    """A rule that reports the full ``pattern`` match if ``group`` has at least ``min_chars``."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags ASCII ``characters`` runs where a ``window`` has entropy >= ``min_bits``."""

    kind: str
    characters: str
    window: int
    min_bits: float


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress a candidate by content (``values``) or preceding text (``contexts``)."""

    values: Sequence[str] = ()
    contexts: Sequence[str] = ()


FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", "[0-9a-f]{24,}"),
)
# Each threshold is the entropy reached by 99% of uniformly random windows, rounded down.
# Hex is sampled from 16 symbols and base64 from 64, since a key uses only one alphabet variant.
CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, min_bits=2.9),
    CharacterClass("entropy_base32", "A-Z2-7", window=20, min_bits=3.34),
    CharacterClass("entropy_lower36", "a-z0-9", window=16, min_bits=3.14),
    CharacterClass("entropy_upper36", "A-Z0-9", window=16, min_bits=3.14),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=20, min_bits=3.64),
    CharacterClass("entropy_base62", "A-Za-z0-9", window=16, min_bits=3.32),
)
ALLOW_LIST = AllowList(
    values=(
        # Plain numbers, and single-case or camel-case words, identifiers and paths.
        r"^[0-9+/_-]++$",
        r"^(?:[a-z/_-]++|[A-Z/_-]++)$",
        r"^(?:[A-Z]?[a-z]{2,}+|[/_-]|(?<![A-Za-z])v?[0-9]++(?![A-Za-z]))++[0-9]{0,4}$",
        # UUIDs, integrity hashes, sequential characters and placeholders.
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"^sha(?:1|256|384|512)-",
        r"(?i:abcdefgh|01234567|12345678|example|placeholder|xxxxxx)",
    ),
    contexts=(r";base64,", r"(?i:\b(?:commit|checksum|etag|md5|sha-?\d+)\W{1,4})"),
)

_CONTEXT_CHARS = 32
_ASCII_CODES = 128
_FIXED_POINT = 1 << 40


def find_secrets(
    docs: DataFrame,
    formats: Sequence[SecretFormat] = FORMATS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: AllowList = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: an array of (``kind``, ``start``, ``end``, ``entropy``), ordered by start.

    Offsets are zero-based, end-exclusive and in code points; secret values are not copied. A known
    format's span covers the full match, so an assignment's span starts at the key name. ``entropy``
    is the maximum window entropy in bits per character, or null for a known format. Among spans
    with the same start, ``formats`` come first in the given order, followed by the longest
    candidate, labelled with the first of ``classes`` that detects it. Candidates contained in an
    earlier span or in an allow-listed candidate are not reported.

    Null or empty text has no secrets, and text is never truncated. Only ``text`` is read, so
    duplicate rows get identical results and nulls in other columns are preserved.
    """

    def scan(text: Column) -> Column:
        spans = [_format_spans(text, fmt, order) for order, fmt in enumerate(formats)]
        spans += [
            _entropy_spans(text, character_class, allow_list, order)
            for order, character_class in enumerate(classes, len(formats))
        ]
        return let(sort_array(concat(*spans)), _filter_reportable_spans)

    return with_fields(
        docs, struct(let(text_or_empty(), scan).alias("secrets")), ["secrets"]
    )


def peak_entropy(value: Column, window: int) -> Column:
    """Return the maximum Shannon entropy over a sliding ``window`` of an ASCII string.

    A window's entropy is log2(window) - sum(c * log2(c)) / window over its character counts c. Each
    step updates only two counts and their terms, so its cost is independent of the window size.
    The sum uses fixed-point arithmetic to avoid drift. Strings shorter than the window return null.
    """
    if not 0 < window < _ASCII_CODES:
        raise ValueError(f"a window must have from 1 to {_ASCII_CODES - 1} characters")
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT)
        for count in range(window + 1)
    ]
    term_lut = lit(terms).cast("array<bigint>")
    byte_lut = array(*[lit(bytes([count])) for count in range(window + 1)])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        """Build the accumulator: one count byte per character code, the sum and its minimum."""
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def adjust_count(
        acc: Column, code: Column, delta: int, min_total: Column
    ) -> Column:
        def update(n: Column) -> Column:
            counts = overlay(acc["counts"], byte_lut[n + delta], code + 1, 1)
            return make_state(
                counts, acc["total"] + term_lut[n + delta] - term_lut[n], min_total
            )

        return let(
            F.ascii(substring(acc["counts"], code + 1, 1).cast("string")), update
        )

    def find_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, right: Column) -> Column:
            def evict_oldest(expanded: Column) -> Column:
                min_total = least(expanded["lowest"], expanded["total"])
                shrunk = adjust_count(
                    expanded, codes[right - window + 1], -1, min_total
                )
                return when(right < window - 1, expanded).otherwise(shrunk)

            return let(adjust_count(acc, codes[right], 1, acc["lowest"]), evict_oldest)

        zero, null = (lit(literal).cast("bigint") for literal in (0, None))
        initial = make_state(lit(bytes(_ASCII_CODES)), zero, null)
        return aggregate(transform(codes, lambda _, i: i), initial, slide_window)[
            "lowest"
        ]

    codes = transform(split(value, ""), lambda char: F.ascii(char))
    return F.round(
        math.log2(window) - let(codes, find_min_total) / float(_FIXED_POINT * window), 9
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``value``, ``end`` and preceding ``context``."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_structs(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    value.alias("value"),
                    ends[i + 1].alias("end"),
                    F.right(gaps[i], lit(_CONTEXT_CHARS)).alias("context"),
                ),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(running(offset_deltas, operator.add), build_structs)

    def locate_if_matched(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)


def _make_span(
    match: Column, rank: Column, order: int, kind: str, **fields: Column
) -> Column:
    """Build a span struct that sorts by start, then ``rank`` (nulls first), then ``order``."""
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        rank.cast("bigint").alias("rank"),
        lit(order).alias("order"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        *[column.alias(name) for name, column in fields.items()],
    )


def _format_spans(text: Column, fmt: SecretFormat, order: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        value = match["value"]
        secret = regexp_extract(value, fmt.pattern, fmt.group) if fmt.group else value
        return length(secret) >= fmt.min_chars

    def to_span(match: Column) -> Column:
        fields = {"cleared": lit(False), "entropy": lit(None).cast("double")}
        return _make_span(match, lit(None), order, fmt.kind, **fields)

    return transform(
        F.filter(_find_matches(text, fmt.pattern), is_long_enough), to_span
    )


def _entropy_spans(
    text: Column, rule: CharacterClass, allow_list: AllowList, order: int
) -> Column:
    """Return the high-entropy and allow-listed candidate spans for one character class."""

    def join_patterns(patterns: Sequence[str]) -> str:
        return f"(?:{'|'.join(patterns) or '(?!)'})"

    def to_span(match: Column) -> Column:
        def score(is_allowed: Column) -> Column:
            value, rank = match["value"], -match["end"]
            entropy = when(~is_allowed, peak_entropy(value, rule.window))
            return _make_span(
                match, rank, order, rule.kind, cleared=is_allowed, entropy=entropy
            )

        value_allowed = match["value"].rlike(join_patterns(allow_list.values))
        return let(
            value_allowed
            | match["context"].rlike(join_patterns(allow_list.contexts) + r"\z"),
            score,
        )

    run_pattern = f"(?<![{rule.characters}])[{rule.characters}]{{{rule.window},}}"
    spans = transform(_find_matches(text, run_pattern), to_span)
    return F.filter(
        spans, lambda span: span["cleared"] | (span["entropy"] >= rule.min_bits)
    )


def _filter_reportable_spans(spans: Column) -> Column:
    """Drop allow-listed or already covered candidates from sorted spans, keeping known formats."""

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: ~span["cleared"]
            & (span["entropy"].isNull() | (span["end"] > max_ends[i])),
        )

    return transform(
        let(running(spans["end"], greatest), filter_spans),
        lambda span: struct(
            *[span[n].alias(n) for n in ("kind", "start", "end", "entropy")]
        ),
    )
