"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Hash each signature chunk into one bucket per error mask, so that every pair within the scheme's
   radius shares a bucket.
3. Prune the large buckets caused by boilerplate text. Shingle counts give an upper bound on
   similarity that rules out most of their members.
4. Cluster the remaining candidate pairs that are within the radius.
5. Verify the links in each cluster on the full shingle sets, then compute connected components.

No step materializes all pairs in a group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    xxhash64,
)

from glyphtide.llm.arrays import bounded_slices, lengths_to_offsets
from glyphtide.llm.columns import text_or_empty
from glyphtide.llm.components import connected_components
from glyphtide.llm.group_links import spanning_links
from glyphtide.llm.id_sets import with_ids, without_ids
from glyphtide.llm.minhash import SignatureScheme, shingle_sets, similar_sets
from glyphtide.operators.joins import join_group_summary
from glyphtide.schemas import to_ddl
from glyphtide.session import default_settings
from glyphtide.sources.scratch import materialize

_SKETCH = {"n_shingles": "bigint", "set_digest": "binary", "signature": "array<bigint>"}
_SLICE_BYTES = 1 << 20
# Near-duplicates compress so well in a shuffle that a small partition can fill a large Arrow batch.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# A document with more shingles than this occupies multiple slots in a comparison block.
_SHINGLES_PER_PLACE = 512
# Above this bucket size, counting shingles is cheaper than pairwise comparison.
_CROWD = 64


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    scheme: SignatureScheme = SignatureScheme(),
    block_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if their ASCII-lowercased word shingle sets have a Jaccard similarity
    of at least ``min_percent``. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. ``block_size`` limits the memory used per comparison and does
    not affect the result.

    Texts that are null or contain no words have no shingles or links; all others are compared in
    full. Rows with the same id form a single node with the links of all their texts. Rows with a
    null id have no links or component and are always kept.
    """
    texts = docs.select(
        col("doc_id").cast("bigint").alias("id"), text_or_empty().alias("text")
    )
    with default_settings(docs.sparkSession, _SMALL_BATCHES):
        sketches = materialize(_compute_sketches(texts, shingle_words, scheme))
        valid_sketches = sketches.filter(isnotnull("id") & (col("n_shingles") > 0))
        sets = materialize(
            valid_sketches.groupBy(*_SKETCH).agg(
                F.min("id").alias("id"), count("*").alias("copies")
            )
        )
        representatives = sets.select("set_digest", "copies", col("id").alias("peer"))
        exact_matches = join_group_summary(
            valid_sketches, representatives, ["set_digest"], "copies", "id"
        )
        links = _find_verified_links(
            sets, texts, shingle_words, min_percent, scheme, block_size
        )
        roots = connected_components(links.union(exact_matches.select("id", "peer")))
    return sketches.join(roots, "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        coalesce("root", "id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Remove near-duplicates from ``docs``, passing ``options`` to ``near_duplicate_classes``."""
    duplicates = near_duplicate_classes(docs, **options).filter(~col("kept"))
    return without_ids(docs, duplicates, "doc_id")


def _find_verified_links(
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    scheme: SignatureScheme,
    block_size: int,
) -> DataFrame:
    """Link the distinct sets that meet the similarity threshold, scanning the corpus once."""
    bucketed = _shared_buckets(sets, scheme)
    candidate_texts = materialize(with_ids(texts, bucketed, "id"))
    candidates = _prune_unmatchable_sets(
        bucketed, candidate_texts, shingle_words, min_percent
    )
    clustered = _hamming_clusters(candidates, sets, scheme, block_size).join(sets, "id")

    n_slots = ceil(col("n_shingles") / _SHINGLES_PER_PLACE)
    members = materialize(
        clustered.select("group", "id", (n_slots / block_size).alias("weight"))
    )
    verify = partial(similar_sets, shingle_words=shingle_words, min_percent=min_percent)
    return spanning_links(
        members, with_ids(candidate_texts, members, "id").toDF("id", "payload"), verify
    )


def _sets_by_slice(
    batches: Iterator[pa.Array], shingle_words: int
) -> Iterator[list[np.ndarray]]:
    for texts in batches:
        for batch_slice in bounded_slices(texts, _SLICE_BYTES):
            yield list(shingle_sets(texts[batch_slice], shingle_words))


def _digests(sets: list[np.ndarray]) -> list[bytes]:
    return list(map(xxhash.xxh3_128_digest, sets))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, scheme: SignatureScheme
) -> DataFrame:
    @arrow_udf(to_ddl(_SKETCH))
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in _sets_by_slice(batches, shingle_words):
            fields = [list(map(len, sets)), _digests(sets), scheme.sign(sets)]
            yield pa.StructArray.from_arrays(fields, list(_SKETCH))

    return texts.select("id", sketch("text").alias("sketch")).select("id", "sketch.*")


def _shared_buckets(sets: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return the members of buckets that contain multiple sets, with each bucket's ``size``."""
    chunks = sets.select("*", posexplode("signature").alias("chunk_no", "chunk"))
    bucket = xxhash64("chunk_no", "mask", col("chunk").bitwiseAND(col("mask")))
    masks = lit(scheme.error_masks()).cast("array<bigint>")
    probes = chunks.withColumn("mask", explode(masks)).withColumn("bucket", bucket)

    # Similar documents collide in many buckets, so deduplicate buckets with identical members.
    bucket_stats = probes.groupBy("bucket").agg(
        count("*").alias("size"), bit_xor(_set_key()).alias("line_up")
    )
    by_membership = bucket_stats.filter(col("size") > 1).groupBy("size", "line_up")
    buckets = by_membership.agg(F.min("bucket").alias("bucket")).drop("line_up")
    members = probes.select("bucket", "id", "n_shingles", _set_key())
    return materialize(join_group_summary(members, buckets, ["bucket"], "size", "id"))


def _set_key() -> Column:
    return xxhash64("set_digest").alias("set_key")


def _prune_unmatchable_sets(
    members: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Drop sets in large buckets that cannot match any set they share a bucket with.

    A shingle exclusive to one set counts toward its unions but never its intersections, so the
    fraction of non-exclusive shingles is an upper bound on that set's Jaccard similarity.
    """
    is_large = col("size") > _CROWD
    large_bucket_members = members.filter(is_large)
    small_bucket_members = members.filter(~is_large)
    large_bucket_sets = large_bucket_members.select(
        "id", "set_key", "n_shingles"
    ).distinct()
    overlapping_buckets = small_bucket_members.join(
        large_bucket_sets, "id", "semi"
    ).select("bucket")
    peer_ids = small_bucket_members.join(overlapping_buckets, "bucket", "semi").select(
        "id"
    )

    candidate_texts = with_ids(
        texts, large_bucket_members.select("id").union(peer_ids), "id"
    )
    exclusive_counts = _count_exclusive_shingles(candidate_texts, shingle_words)
    is_unmatchable = 100 * (col("n_shingles") - col("n_own")) < min_percent * col(
        "n_shingles"
    )
    unmatchable_sets = large_bucket_sets.join(exclusive_counts, "set_key").filter(
        is_unmatchable
    )
    return materialize(members.join(unmatchable_sets, "set_key", "anti"))


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles that occur in no other input set, as ``n_own`` per ``set_key``."""

    @arrow_udf("set_digest binary, shingles array<bigint>")
    def extract_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in _sets_by_slice(batches, shingle_words):
            flat = np.concatenate(sets).view(np.int64)
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, sets))), flat
            )
            yield pa.StructArray.from_arrays(
                [_digests(sets), shingles], ["set_digest", "shingles"]
            )

    return (
        texts.select(inline(array(extract_shingles("text"))))
        .select(_set_key(), explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last_key"))
        .filter(col("set_key") == col("last_key"))
        .groupBy("set_key")
        .agg(count("*").alias("n_own"))
    )


def _hamming_clusters(
    members: DataFrame, sets: DataFrame, scheme: SignatureScheme, block_size: int
) -> DataFrame:
    """Cluster members within the Hamming radius; return ``group`` and ``id`` for non-singletons."""
    weight = lit(1 / block_size).alias("weight")
    weighted_members = members.select(col("bucket").alias("group"), "id", weight)
    signatures = sets.select("id", col("signature").alias("payload"))
    links = spanning_links(weighted_members, signatures, scheme.within_radius)
    roots = connected_components(links).select(col("root").alias("group"), "id")
    return roots.union(roots.select("group", "group").distinct())
