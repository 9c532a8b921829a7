"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from glyphtide.sources.parquet import from_tuples

Docs = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and trailing  \n",
    "ÉCOLE École école İstanbul ΣΟΦΟΣ",
    "no break thin space 　wide \u0085next \x1cseparator",
    "emoji 🙂🙂 and 𝔣𝔯𝔞𝔨𝔱𝔲𝔯, 中文没有空格, nul\x00byte",
    "it's we'll  'quoted' <|endoftext|> <s> 12,345.6\r\n\r\n\tindented",
]


def make_docs_df(
    spark: SparkSession, docs: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with ``num_partitions`` partitions."""
    df = from_tuples(spark, {"doc_id": "bigint", "text": "string"}, docs)
    return df.repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return docs.select(
        "*", *[lit("extra").alias(name) for name in (*names, "odd.name")]
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_docs() -> Docs:
    """Return the edge-case texts with unique IDs, plus a duplicate row and a row with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9003, EDGE_CASE_TEXTS[3]),
        (None, "a text without an id"),
    ]
