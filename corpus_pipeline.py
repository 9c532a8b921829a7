"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` and consumes the full output of the previous
stage. All stages except the last return the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from glyphtide.llm import jobs, mixing
from glyphtide.llm.columns import WORD_PATTERN
from glyphtide.llm.line_dedup import drop_repeated_lines
from glyphtide.llm.near_duplicates import drop_near_duplicates
from glyphtide.llm.pieces import encode_pieces
from glyphtide.llm.repetition import evaluate_repetition
from glyphtide.llm.tokenizer_files import TokenizerFile
from glyphtide.sources.parquet import write_table
from glyphtide.sources.scratch import new_workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty ones."""
    return evaluate_repetition(docs).filter("kept").select(*COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower id.

    Modified documents get an updated ``n_chars`` and are dropped if no words remain. All other
    documents, including null and empty ones, pass through unchanged.
    """
    is_changed = col("n_dropped") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    deduped_df = drop_repeated_lines(docs.select(*COLUMNS)).withColumn(
        "n_chars", n_chars
    )
    return deduped_df.filter(~is_changed | col("text").rlike(WORD_PATTERN)).select(
        *COLUMNS
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words.

    Upsampled rows are exact duplicates. Sources with no words are excluded.
    """
    sources_df = mixing.with_cyclic_weights(
        mixing.source_sizes(docs), jobs.SOURCE_WEIGHTS
    )
    return mixing.mix(docs.select(*COLUMNS), mixing.plan_mix(sources_df)).select(
        *COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its n-best segmentations. Null or empty text yields no tokens."""
    encoded_df = encode_pieces(docs, TokenizerFile.read(jobs.PIECE_MODEL), jobs.N_BEST)
    return encoded_df.select("doc_id", "lang", "source", *jobs.encoding_columns())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = jobs.documents(spark, sf_dir)
    workspace = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs
