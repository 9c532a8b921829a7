"""Built-in corpus jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains ``documents.parquet`` and ``embeddings.parquet``. Each job applies one operator
to a full table and reports on every row. Intermediate data is written to ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    monotonically_increasing_id,
    sha2,
    transform,
)

from glyphtide.llm import mixing, repetition
from glyphtide.llm.columns import text_or_empty, word_count
from glyphtide.llm.language_model import NgramModel
from glyphtide.llm.license_scan import find_licenses
from glyphtide.llm.line_dedup import drop_repeated_lines
from glyphtide.llm.near_duplicates import near_duplicate_classes
from glyphtide.llm.pieces import encode_pieces
from glyphtide.llm.secret_scan import FORMATS, find_secrets
from glyphtide.llm.token_counts import count_tokens
from glyphtide.llm.tokenizer_files import TokenizerFile
from glyphtide.llm.top_k import quantise_vector, top_k
from glyphtide.operators.joins import join_group_summary
from glyphtide.sources.parquet import table_path
from glyphtide.sources.scratch import materialize, new_workspace

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
PIECE_MODEL = "piece_bpe_32k.model"
N_BEST = 4
SOURCE_WEIGHTS = (1, 2, 3)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    docs_df = documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = NgramModel.fit(docs_df.filter(~is_held_out))
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    tokenizer = TokenizerFile.read(COUNTING_TOKENIZER)
    cache_path = new_workspace(spark, "token-cache")
    counts_df = count_tokens(documents(spark, data_dir), tokenizer, cache_path)
    is_over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", is_over_limit.alias("over_limit")
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality filter."""
    return repetition.evaluate_repetition(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        repetition.symbol_count(text_or_empty()).alias("n_symbols"),
        repetition.repeated_line_count(text_or_empty()).alias("n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def encoding_columns() -> list[Column]:
    """Return the output columns for an encoded document."""
    n_pieces = F.size("piece_ids").cast("bigint").alias("n_pieces")
    return [n_pieces, *map(col, ["piece_ids", "score", "alternatives", "lossless"])]


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's four best segmentations and whether decoding is lossless."""
    encoded_df = encode_pieces(
        documents(spark, data_dir), TokenizerFile.read(PIECE_MODEL), N_BEST
    )
    return encoded_df.select("doc_id", *encoding_columns())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_classes(
        documents(spark, data_dir), shingle_words=4, min_percent=80
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and report counts and a hash of the remaining text."""
    deduplicated_df = drop_repeated_lines(
        documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(text_or_empty(), 256)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for declared licences and licence sentences."""
    return find_licenses(documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences.identifier", ",").alias("license_sentences"),
        "needs_review",
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours of every hundredth embedding by inner product, excluding itself."""
    vectors_df = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        col("vec_id").alias("id"), quantise_vector("embedding", 1024).alias("vector")
    )
    neighbours_df = top_k(
        vectors_df.filter(col("id") % 100 == 0), vectors_df, k=10, exclude_self=True
    )
    return neighbours_df.withColumnRenamed("item_id", "vec_id")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets: report all spans, plus counts and a hash for known formats."""
    known_kinds = [secret_format.kind for secret_format in FORMATS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and report the word count sampled per document.

    Duplicate input rows are reported separately, so the report totals match the mixed corpus.
    """
    size = word_count(text_or_empty()).alias("size")
    row_id = monotonically_increasing_id().alias("row_no")
    docs_df = materialize(
        documents(spark, data_dir).select("doc_id", "source", size, row_id)
    )
    source_sizes_df = mixing.source_sizes(docs_df, col("size"))
    plan_df = mixing.plan_mix(
        mixing.with_cyclic_weights(source_sizes_df, SOURCE_WEIGHTS)
    )

    # Add a copy_no = 0 row per document so that unsampled documents still appear in the report.
    copies_df = mixing.mix(docs_df, plan_df).unionByName(
        docs_df.withColumn("copy_no", lit(0))
    )
    copy_counts_df = copies_df.groupBy(*docs_df.columns).agg(
        F.max("copy_no").alias("copies")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return join_group_summary(
        copy_counts_df, plan_df, ["source"], "n_docs", "row_no"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
