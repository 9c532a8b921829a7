"""Document token counting with a cache that persists across jobs.

Tokenization is far more expensive than hashing, and successive corpus versions share most of their
texts. Counts are therefore keyed by content digest and tokenizer version digest, and each job
tokenizes only the distinct texts missing from the cache.
"""

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from glyphtide.llm.arrays import bounded_slices, lengths_to_offsets, sums
from glyphtide.llm.columns import text_or_empty
from glyphtide.llm.id_sets import with_ids
from glyphtide.llm.tokenizer_files import TokenizerFile
from glyphtide.operators.joins import join_group_summary
from glyphtide.sources.commits import AppendTable
from glyphtide.sources.scratch import materialize

CACHE_SCHEMA = {
    "tokenizer_digest": "string",
    "content_digest": "binary",
    "n_tokens": "bigint",
}

_TokenCounter = Callable[[pa.Array], np.ndarray]
_SLICE_BYTES = 16 << 20
# The tokenizer libraries use about 100 bytes of memory per token while encoding.
_ENCODED_BYTES = 1 << 16


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``was_cached`` for each document.

    Counts match the tokenizer's output with no added special tokens, truncation or padding. New
    counts are appended to the table at ``cache_path`` in one atomic commit before returning.
    Multiple tokenizers can share that table.

    Only normalisation that cannot change a count is applied: null becomes the empty string and
    invalid UTF-8 bytes become U+FFFD. Text of any length is counted in full. Rows with duplicate
    or null ids each get their own result.
    """
    cache = AppendTable(docs.sparkSession, cache_path, CACHE_SCHEMA)
    version = tokenizer.version_digest()
    cached = _deduplicate_by_content(
        cache.read().filter(col("tokenizer_digest") == version)
    )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    digest = unhex(sha2("text", 256)).alias("content_digest")
    row_key = coalesce(col("doc_id").try_cast("bigint"), xxhash64("text")).alias(
        "row_key"
    )
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    digests = materialize(texts.select("doc_id", n_bytes, digest, row_key))

    distinct = materialize(
        digests.groupBy("content_digest")
        .agg(count("*").alias("copies"), F.min("row_key").alias("row_key"))
        .join(cached, "content_digest", "left")
        .withColumn("was_cached", isnotnull("n_tokens"))
    )
    counts = distinct.filter("was_cached")
    misses = distinct.filter("NOT was_cached").drop("n_tokens")
    if not misses.isEmpty():
        uncached = with_ids(texts.select("text", row_key), misses, "row_key")
        encoded = _deduplicate_by_content(
            _with_token_count(uncached, tokenizer).select(digest, "n_tokens")
        )
        new_counts = materialize(misses.join(encoded, "content_digest"))
        cache.append(new_counts.withColumn("tokenizer_digest", lit(version)))
        counts = counts.unionByName(new_counts)

    summary = counts.drop("row_key")
    per_doc = join_group_summary(
        digests, summary, ["content_digest"], "copies", "doc_id"
    )
    return per_doc.select("doc_id", "n_bytes", "n_tokens", "was_cached")


def _deduplicate_by_content(counts: DataFrame) -> DataFrame:
    """Keep one count per digest, since duplicate rows or concurrent jobs can produce several."""
    return counts.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))


def _with_token_count(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(tokenizer.content)
    library = tokenizer.library
    by_word = _encodes_words_independently(tokenizer)

    @arrow_udf("bigint")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _make_token_counter(TokenizerFile(library, broadcast_vocab.value))
        for batch in batches:
            for chunk_slice in bounded_slices(batch, _SLICE_BYTES):
                chunk = batch[chunk_slice]
                yield pa.array(
                    _count_by_word(chunk, counter) if by_word else counter(chunk)
                )

    return texts.withColumn("n_tokens", token_count_udf("text"))


def _make_token_counter(tokenizer: TokenizerFile) -> _TokenCounter:
    if tokenizer.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=tokenizer.content)
        encode, options = processor.encode, {"num_threads": 1}
    else:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_buffer(tokenizer.content)
        model.no_truncation()
        model.no_padding()
        encode, options = model.encode_batch_fast, {"add_special_tokens": False}

    def count_batch(texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunk_slice in bounded_slices(texts, _ENCODED_BYTES):
            strings = texts[chunk_slice].to_numpy(zero_copy_only=False).tolist()
            counts[chunk_slice] = list(map(len, encode(strings, **options)))
        return counts

    return count_batch


def _encodes_words_independently(tokenizer: TokenizerFile) -> bool:
    """Return whether each word can be tokenized separately without changing the result.

    This holds for the byte-level pre-tokenizer regex, provided nothing else depends on whitespace.
    """
    if tokenizer.library != "tokenizers":
        return False
    config = json.loads(tokenizer.content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", ())
        )
    )


def _count_by_word(texts: pa.Array, counter: _TokenCounter) -> np.ndarray:
    """Count tokens by splitting before each word's leading space and encoding distinct segments."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = pa.concat_arrays([texts]).buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(buffer, np.uint8, offsets[-1])

    # In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
    begins_word = np.arange(256) > ord(" ")
    begins_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & begins_word[data[1:]]
    is_split[offsets] = True

    splits = np.flatnonzero(is_split)
    segments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), buffer
    )
    encoded = segments.dictionary_encode()
    counts = counter(encoded.dictionary)[encoded.indices.to_numpy()]
    return sums(counts, np.searchsorted(splits, offsets))
