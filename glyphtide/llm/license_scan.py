"""Detect licenses in text by sentence matching.

Follows German, Manabe and Inoue (2010). Each sentence is normalized and mapped to the identifier
of the pattern it matches. Ordered rules then match sequences of these identifiers, which
distinguishes licenses that differ by a single clause. The scan is one expression per row, so it
needs no shuffle, and text without any license keyword takes only one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from glyphtide.llm.columns import let, text_or_empty, with_fields
from glyphtide.llm.license_catalog import CATALOG, CATEGORIES, LicenseCatalog

_FIELDS = ("licenses", "license_category", "license_sentences", "needs_review")

# Identifiers for sentences not in the catalog: those that mention licensing, and all others.
_UNKNOWN = "unknown"
_UNMATCHED_SENTENCE = "-"

# Split at closing punctuation, at blank lines (ignoring comment markers), or before an SPDX tag.
_SENTENCE_END = "|".join(
    [
        r"""(?<!\b[vV])[.!?]["')]*+(?=\s|\z)""",
        r":[\h\r]*+\n",
        r"\n[\h\r#*/;%-]*+\n",
        r"\n(?=\W{0,8}SPDX-)",
    ]
)
_NON_WORD_PATTERN = r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++"


def find_licenses(
    docs: DataFrame, catalog: LicenseCatalog = CATALOG, max_gap: int = 1
) -> DataFrame:
    """Add columns with each document's detected licenses and the supporting evidence.

    - ``licenses``: distinct SPDX names, in order of appearance.
    - ``license_category``: the most restrictive of their ``CATEGORIES``; null if there are none.
    - ``license_sentences``: (``sentence_no``, ``identifier``) for each license-related sentence.
    - ``needs_review``: true if there is a license-related sentence but no rule matched.

    Matching ignores case, punctuation, comment markers, list numbering and line wrapping, and
    allows up to ``max_gap`` unrecognized sentences between two sentences of a rule. If several
    patterns match, the first in the catalog is used. Null or empty text yields no licenses, and
    text is never truncated. Only ``text`` is read, so duplicate rows get identical results.
    """

    def classify_sentences(text: Column) -> Column:
        sentences = F.filter(
            split(text, _SENTENCE_END), lambda part: part.rlike(r"\p{L}{2}")
        )
        identifiers = transform(
            sentences, lambda sentence: _classify_sentence(sentence, catalog)
        )
        return when(_has_keyword(text, catalog), identifiers).otherwise(array())

    def build_report(identifiers: Column) -> Column:
        return let(
            _apply_license_rules(identifiers, catalog, max_gap),
            lambda matches: _report(identifiers, matches),
        )

    return with_fields(
        docs, let(let(text_or_empty(), classify_sentences), build_report), _FIELDS
    )


def _has_keyword(text: Column, catalog: LicenseCatalog) -> Column:
    return text.rlike(f"(?i){catalog.cues}")


def _classify_sentence(sentence: Column, catalog: LicenseCatalog) -> Column:
    def match_patterns(normalized: Column) -> Column:
        candidates = [
            when(
                normalized.rlike(f" (?:{pattern}) "),
                regexp_replace(normalized, f"^.*? (?:{pattern}) .*", identifier),
            )
            for identifier, pattern in catalog.sentences
        ]
        return coalesce(*candidates, when(normalized.contains(" licens"), _UNKNOWN))

    padded = concat(lit(" "), lower(sentence), lit(" "))
    cleaned = regexp_replace(padded, _NON_WORD_PATTERN, " ")
    normalized = replace(cleaned, lit("licenc"), lit("licens"))
    return coalesce(
        when(_has_keyword(sentence, catalog), let(normalized, match_patterns)),
        lit(_UNMATCHED_SENTENCE),
    )


def _apply_license_rules(
    identifiers: Column, catalog: LicenseCatalog, max_gap: int
) -> Column:
    """Apply the rules in order, replacing matched identifiers with ``<category:license>``."""
    sequence = array_join(identifiers, " ")
    gap_pattern = f" (?:(?:{_UNMATCHED_SENTENCE}|{_UNKNOWN}) ){{0,{max_gap}}}"
    for rule in catalog.rules:
        rule_pattern = gap_pattern.join(
            f"(?:{pattern})" for pattern in rule.sequence.split()
        )
        sequence = regexp_replace(
            sequence,
            rf"(?<!\S){rule_pattern}(?!\S)",
            f"<{rule.category}:{rule.license}>",
        )
    return array_distinct(regexp_extract_all(sequence, lit("<([^>]*)>"), 1))


def _report(identifiers: Column, matches: Column) -> Column:
    indexed_sentences = transform(
        identifiers,
        lambda name, index: struct(
            index.alias("sentence_no"), name.alias("identifier")
        ),
    )
    categories = transform(matches, lambda entry: substring_index(entry, ":", 1))
    fields = (
        transform(matches, lambda entry: substring_index(entry, ":", -1)),
        try_element_at(array_intersect(lit(list(CATEGORIES)), categories), lit(-1)),
        F.filter(
            indexed_sentences,
            lambda sentence: sentence["identifier"] != _UNMATCHED_SENTENCE,
        ),
        (size(matches) == 0)
        & exists(identifiers, lambda name: name != _UNMATCHED_SENTENCE),
    )
    return struct(
        *[field.alias(name) for field, name in zip(fields, _FIELDS, strict=True)]
    )
