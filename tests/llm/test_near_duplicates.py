"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from glyphtide.llm import near_duplicates
from glyphtide.llm.components import connected_components
from glyphtide.llm.group_links import spanning_links
from glyphtide.llm.minhash import SignatureScheme, shingle_sets
from glyphtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from glyphtide.session import default_settings
from glyphtide.sources.parquet import from_tuples
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
    split_words,
)


def _find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def _brute_force(docs, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in _find_component_roots(shingles, edges).items()
    ]


def _mutate_text(rng, text, n_changes):
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = random_text(rng, 1, 10**9)
    return " ".join(words)


@pytest.mark.parametrize(("shingle_words", "block_size"), [(4, 1024), (5, 12)])
def test_clusters_match_brute_force(spark, shingle_words, block_size):
    rng = random.Random(shingle_words)
    original, passage, long_text = (random_text(rng, n) for n in (120, 60, 400))
    texts = [
        *[_mutate_text(rng, original, rng.randrange(6)) for _ in range(120)],
        *[f"{random_text(rng, rng.randrange(2, 30))} {passage}" for _ in range(60)],
        *[
            " ".join(long_text.split()[start : start + 100])
            for start in range(0, 300, 8)
        ],
        *[random_text(rng, 30) for _ in range(30)],
        *[
            "Two words",
            "two  WORDS",
            "words two",
            "two words more",
            "É",
            "é",
            *EDGE_CASE_TEXTS * 2,
        ],
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = near_duplicate_classes(
        make_docs_df(spark, docs), shingle_words, block_size=block_size
    )
    assert_same_rows(clusters_df, _brute_force(docs, shingle_words))


@pytest.mark.usefixtures("no_broadcasts")
def test_large_clusters_match_brute_force_without_broadcast_joins(spark):
    rng = random.Random(6)
    original = random_text(rng, 120)
    boilerplate = random_text(rng, 20)
    texts = [_mutate_text(rng, original, rng.randrange(5)) for _ in range(100)]
    texts += [
        *[boilerplate] * 100,
        *[random_text(rng, 30) for _ in range(90)],
        *EDGE_CASE_TEXTS,
    ]
    docs = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    clusters_df = near_duplicate_classes(make_docs_df(spark, docs), block_size=32)
    assert_same_rows(clusters_df, _brute_force(docs, 5))


def test_texts_that_only_share_a_passage_are_never_compared(spark, monkeypatch):
    rng, compared_ids = random.Random(2), set()
    passage = random_text(rng, 84)
    # A prefix of 20 unique words puts the Jaccard similarity to the passage exactly at the threshold.
    prefix_lengths = [0, 20, *[21, 25] * 200]
    docs = [
        (i, f"{random_text(rng, n, 10**9)} {passage}")
        for i, n in enumerate(prefix_lengths)
    ]
    docs.append((999, f"one more {docs[7][1]}"))

    def spy(members_df, *args):
        compared_ids.update(row.id for row in members_df.collect())
        return spanning_links(members_df, *args)

    monkeypatch.setattr(near_duplicates, "spanning_links", spy)
    assert_same_rows(
        near_duplicate_classes(make_docs_df(spark, docs)), _brute_force(docs, 5)
    )
    assert compared_ids == {0, 1, 7, 999}


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_text(random.Random(1), 200_004, 10**9).split()
    docs = [(1, words), (2, words[:160_004]), (3, words[40_001:])]
    clusters_df = near_duplicate_classes(
        make_docs_df(spark, [(i, " ".join(doc_words)) for i, doc_words in docs])
    )
    expected = [(1, 200_000, 1, True), (2, 160_000, 1, False), (3, 159_999, 3, True)]
    assert_same_rows(clusters_df, expected)


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same text"),
        (None, "same text"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "id", "kept", "group", "signature"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (1,), (None,), (3,)])


def test_empty_input_has_no_clusters(spark):
    assert near_duplicate_classes(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("scheme", [SignatureScheme(), SignatureScheme(2, 6, 12, 2)])
def test_every_pair_within_the_radius_shares_a_bucket(scheme):
    rng = np.random.default_rng(0)
    (signature,) = scheme.sign([np.arange(50, dtype=np.uint64)]).to_pylist()
    for extra_errors in (0, 1):
        # Spread errors evenly across chunks, which is the worst case for finding a match.
        mutated, chunks = list(signature), rng.permutation(scheme.chunks)
        for error in range(scheme.radius + extra_errors):
            mutated[chunks[error % scheme.chunks]] ^= (
                1 << error // scheme.chunks * scheme.bits
            )
        masks = scheme.error_masks()
        shares_bucket = any(
            a & mask == b & mask for a, b in zip(signature, mutated) for mask in masks
        )
        compare = scheme.within_radius(pa.array([signature, mutated]))
        assert (
            shares_bucket
            == compare(np.array([0]), np.array([1])).item()
            == (extra_errors == 0)
        )


def test_bucket_collisions_are_rare_for_unrelated_documents():
    scheme = SignatureScheme(bits=4)
    rng = np.random.default_rng(1)
    hash_sets = list(rng.integers(0, 2**63, (2000, 30), np.uint64))
    chunks = scheme.sign(hash_sets).flatten().to_numpy().reshape(len(hash_sets), -1).T
    bucket_keys = [chunk & mask for chunk in chunks for mask in scheme.error_masks()]
    bucket_sizes = np.concatenate([np.unique_counts(key).counts for key in bucket_keys])
    collisions_per_doc = (bucket_sizes * (bucket_sizes - 1)).sum() / len(hash_sets)
    assert collisions_per_doc == pytest.approx(
        scheme.chance_meetings(len(hash_sets)), rel=0.1
    )
    assert SignatureScheme().chance_meetings(10**10) < 0.01


@pytest.mark.parametrize("scheme", [SignatureScheme(), SignatureScheme(bits=8)])
def test_signature_distances_follow_binomial_distribution(scheme):
    rng = random.Random(3)
    texts = [random_text(rng, 50, 10**9).split() for _ in range(1500)]
    full_signatures, prefix_signatures = (
        scheme.sign(
            list(shingle_sets(pa.array([" ".join(words[:n]) for words in texts]), 1))
        ).flatten()
        for n in (50, 40)
    )
    shifts = np.arange(scheme.chunk_length) * scheme.bits
    differences = (
        (full_signatures.to_numpy() ^ prefix_signatures.to_numpy())[:, None] >> shifts
    ) % 2**scheme.bits
    distances = np.count_nonzero(differences.reshape(len(texts), -1), axis=1)
    assert distances.mean() == pytest.approx(20, abs=0.5)
    assert distances.std() == pytest.approx(4, abs=0.3)
    assert distances.max() <= scheme.radius and scheme.miss_probability(0.8) < 1e-5


@pytest.mark.parametrize("links_per_task", [5, 1_000])
def test_connected_components_of_chain_and_star_graphs(spark, links_per_task):
    chain_nodes = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (7, 7),
    ]
    roots = _find_component_roots({node for edge in edges for node in edge}, edges)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        edges_df = from_tuples(spark, {"id": "bigint", "peer": "bigint"}, edges)
        components_df = connected_components(edges_df, links_per_task)
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_multi_block_groups_preserve_connectivity(spark):
    def make_matcher(payloads):
        values = payloads.to_numpy()
        return lambda left, right: abs(values[left, None] - values[right]) <= 1

    rng = random.Random(5)
    values = dict(enumerate([0] * 60 + rng.choices(range(300), k=140)))
    schema = {
        "group": "bigint",
        "id": "bigint",
        "weight": "double",
        "payload": "bigint",
    }
    members_df = from_tuples(
        spark, schema, [(i % 2, i, 0.1, value) for i, value in values.items()]
    )
    edges = spanning_links(
        members_df.drop("payload"), members_df["id", "payload"], make_matcher
    ).collect()

    pairs = [(a, b) for a, b in combinations(values, 2) if a % 2 == b % 2]
    matches = [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 1]
    assert _find_component_roots(values, edges) == _find_component_roots(
        values, matches
    )
