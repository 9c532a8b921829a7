"""Train an n-gram language model on a full corpus and use it to score documents.

Tokens are ASCII-lowercased words followed by one end-of-sequence (EOS) token, which is also the
first word's context. Smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994):

    P(w | h) = max(c(h w) - D, 0) / c(h) + backoff(h) * P(w | h without its first word)

The base case is P(w) = (c(w) + 1) / (N + V + 1), which reserves a single pseudocount for all
out-of-vocabulary words.

Training scans the corpus to count words, to find very frequent contexts, and to shuffle the window
of ``order`` words at each token to its trie shard. Lower-order n-grams are prefixes of those
windows, so they are never shuffled. Words and n-grams are stored as shards in the shared directory,
and the session holds only their totals. Words are identified by a 63-bit hash.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from glyphtide.llm import ngram_trie
from glyphtide.llm.arrays import (
    Batches,
    Words,
    bounded_slices,
    from_lists,
    lists_by_key,
)
from glyphtide.llm.columns import text_or_empty
from glyphtide.llm.ngram_trie import NO_WORD, encode_sequence, load_sequence
from glyphtide.llm.shard_files import (
    MAPPED_BYTES,
    Arrays,
    BlockFinalizer,
    Lookup,
    Shards,
    can_memory_map,
    map_with_lookups,
    write_shard,
)
from glyphtide.llm.trie_layout import TrieLayout
from glyphtide.schemas import to_ddl
from glyphtide.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from glyphtide.sources import files
from glyphtide.sources.parquet import from_tuples, write_table
from glyphtide.sources.scratch import materialize, new_workspace

_END_HASH = 0
_BLOCK_BYTES = 3 << 20
_BYTES_PER_TOKEN = 8
# An n-gram costs a task far more than a token, so trie shards are smaller by this factor.
_PARTS_PER_SHARD = 4
# Shuffled lookups are several times the size of the input text, so score in this many rounds.
_SCORING_ROUNDS = 6
_FOLDERS = ("words", "trie")
_SHARD_FILES_SCHEMA = {"shard": "bigint", "n_bytes": "bigint"}
_MANIFEST_SCHEMA = {"json": "string"}
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Model settings: n-gram ``order``, ``discount`` D, and quantization ``bits`` per probability.

    With D below 1, every word and n-gram in the training data is stored. A larger D prunes the
    model: entries seen at most D times have no discounted probability and no trie node.
    ``shard_tokens`` and ``mapped_bytes`` limit memory per task and per machine, respectively, and
    do not affect scores.
    """

    order: int = 3
    discount: float = 0.9
    bits: int = 8
    shard_tokens: int = 6_000_000
    mapped_bytes: int = MAPPED_BYTES

    def __post_init__(self):
        if self.order < 2 or self.discount <= 0 or not 1 <= self.bits <= 16:
            raise ValueError(
                "order must be at least 2, discount positive, and bits from 1 to 16"
            )

    @property
    def part_tokens(self) -> int:
        """Tokens per trie shard; contexts with a higher count are split across shards."""
        return math.ceil(self.shard_tokens / _PARTS_PER_SHARD)


@dataclass(frozen=True)
class Vocabulary:
    """The id and count of each of the ``n_distinct`` words among ``n_tokens`` training tokens."""

    settings: NgramSettings
    shards: Shards
    n_tokens: int
    n_distinct: int

    @property
    def id_type(self) -> str:
        """The SQL type of word ids. Shards are roughly balanced, so ids are nearly contiguous."""
        return "int" if self.n_distinct < 1 << 30 else "bigint"

    def lookup(self) -> Lookup:
        """Build the lookup that adds ``words``: the id and count of a block's distinct tokens."""
        n_shards = self.shards.count

        def build_queries(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
            return block["hashes"][None], block["hashes"] % n_shards

        def query_shard(arrays: Arrays, queries: np.ndarray) -> np.ndarray:
            indices, found = load_sequence(arrays, "hashes").successor(queries[0])
            ranks = arrays["ranks"][indices * found].astype(np.int64)
            counts = (
                arrays["counts"][np.searchsorted(arrays["last_ranks"], ranks)] * found
            )
            ids = _word_ids(ranks, arrays["shard"][0], n_shards)
            # If a word is rare enough to be pruned, so is every n-gram that contains it.
            return np.stack(
                [np.where(counts > self.settings.discount, ids, NO_WORD), counts]
            )

        return Lookup(
            "words", self.shards, build_queries, query_shard, question_width=1, width=2
        )

    def map_blocks(
        self, texts: DataFrame, finalize: BlockFinalizer, schema: str
    ) -> DataFrame:
        """Look up ``words`` for each token block, then convert it to rows with ``finalize``."""
        lookups = [self.lookup()]
        mapped_bytes = self.settings.mapped_bytes
        return map_with_lookups(
            texts, _token_blocks, lookups, finalize, schema, mapped_bytes
        )

    def counts_by_id(self, spark: SparkSession) -> DataFrame:
        """Return the id (``word_0``) and ``count`` of every unpruned word."""

        def read_shards(batches: Batches) -> Batches:
            for shard in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                if arrays := self.shards.open(shard):
                    counts = np.repeat(
                        arrays["counts"], np.diff(arrays["last_ranks"], prepend=-1)
                    )
                    ranks = np.flatnonzero(counts > self.settings.discount)
                    ids = _word_ids(ranks, shard, self.shards.count)
                    yield pa.record_batch({"word_0": ids, "count": counts[ranks]})

        return spark.range(self.shards.count).mapInArrow(
            read_shards, "word_0 bigint, count bigint"
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Holds only paths and totals; use ``load`` to reopen it in a later session."""

    vocabulary: Vocabulary
    layout: TrieLayout
    trie: Shards

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: NgramSettings = NgramSettings(),
        path: str | None = None,
    ) -> "NgramModel":
        """Train on the full ``text`` of every row and write shards to the new directory ``path``.

        Null text is treated as empty, and duplicate rows are counted each time. Empty input yields
        an empty vocabulary, so the model assigns probability 1 to every token.
        """
        spark = docs.sparkSession
        path = path or new_workspace(spark, "ngram-model")
        if files.exists(spark, path):
            raise FileExistsError(f"{path} exists already")
        words_path, trie_path = (
            files.qualify_path(spark, f"{path}/{subdir}") for subdir in _FOLDERS
        )
        for subdir in _FOLDERS:
            files.make_folder(spark, f"{path}/{subdir}")

        null_id = lit(None).cast("bigint").alias("doc_id")
        texts = docs.select(null_id, text_or_empty().alias("text"))
        with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            vocabulary = _count_words(texts, settings, words_path)
            hot_contexts = _count_ngrams(
                texts, vocabulary, settings.part_tokens, settings.order - 1
            )
            n_shards = vocabulary.n_tokens // settings.part_tokens + 1
            layout = TrieLayout.of(hot_contexts, n_shards, settings.part_tokens)
            model = cls(vocabulary, *_build_trie(texts, vocabulary, layout, trie_path))
        write_table(
            from_tuples(spark, _MANIFEST_SCHEMA, [(model._manifest(),)]),
            f"{path}/manifest",
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a model from a directory written by ``fit``, or from a copy of it.

        The manifest is written last, so output from an interrupted training run is rejected.
        """
        if not files.exists(spark, f"{path}/manifest"):
            raise FileNotFoundError(f"there is no finished model at {path}")
        manifest = json.loads(spark.read.parquet(f"{path}/manifest").first()["json"])
        words, trie = (
            Shards.from_description(
                files.qualify_path(spark, f"{path}/{subdir}"), manifest[subdir]
            )
            for subdir in _FOLDERS
        )
        settings = NgramSettings(**manifest["settings"])
        vocabulary = Vocabulary(
            settings, words, manifest["n_tokens"], manifest["n_distinct"]
        )
        return cls(vocabulary, TrieLayout.from_description(manifest["layout"]), trie)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the
        full text, and ``base_score`` is its unigram equivalent. Null or empty text is scored as a
        single EOS token. Rows with duplicate or null ids are scored separately. If the model can't
        be memory-mapped, scores are computed eagerly and materialized in the shared directory.
        """
        vocabulary = self.vocabulary
        mapped_bytes = self.vocabulary.settings.mapped_bytes
        lookups = [vocabulary.lookup(), self._lookup()]
        finalize = partial(_score_block, vocabulary=vocabulary)

        def score_docs(df: DataFrame) -> DataFrame:
            texts = df.select(
                col("doc_id").cast("bigint"), text_or_empty().alias("text")
            )
            return map_with_lookups(
                texts, _token_blocks, lookups, finalize, _SCORES_SCHEMA, mapped_bytes
            )

        if can_memory_map(lookups, mapped_bytes):
            return score_docs(docs)
        round_id = pmod(xxhash64("doc_id", "text"), lit(_SCORING_ROUNDS))
        with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            results = [
                materialize(score_docs(docs.filter(round_id == n)))
                for n in range(_SCORING_ROUNDS)
            ]
        return reduce(DataFrame.unionByName, results)

    def _lookup(self) -> Lookup:
        """Build the lookup that adds ``codes``: quantized backoffs and probabilities per window."""
        layout = self.layout
        settings = self.vocabulary.settings

        def build_queries(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
            windows = _windows(block, settings.order)
            return windows, layout.shard_of(windows)

        def query_shard(arrays: Arrays, windows: np.ndarray) -> np.ndarray:
            codes = ngram_trie.walk_trie(arrays, windows)
            layout.set_backoffs(windows, codes, settings.bits)
            return codes

        widths = settings.order, 2 * (settings.order - 1)
        types = self.vocabulary.id_type, "smallint" if settings.bits < 15 else "int"
        return Lookup("codes", self.trie, build_queries, query_shard, *widths, *types)

    def _manifest(self) -> str:
        return json.dumps(
            {
                "settings": asdict(self.vocabulary.settings),
                "n_tokens": self.vocabulary.n_tokens,
                "n_distinct": self.vocabulary.n_distinct,
                "words": self.vocabulary.shards.description(),
                "layout": self.layout.description(),
                "trie": self.trie.description(),
            }
        )


def _token_blocks(batches: Batches) -> Iterator[Arrays]:
    """Yield blocks whose ``tokens`` index sorted ``hashes``, with EOS before and after each text."""
    for batch in batches:
        for chunk in bounded_slices(batch["text"], _BLOCK_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"][chunk]))
            doc_ids = batch["doc_id"][chunk]
            unsorted_hashes = np.append(
                (words.distinct_hashes() >> 1).view(np.int64), _END_HASH
            )
            hashes, indices = np.unique(unsorted_hashes, return_inverse=True)
            eos_positions = np.repeat(words.offsets, 2)[1:-1]
            yield {
                "doc_ids": doc_ids.fill_null(0).to_numpy(),
                "lacks_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
                "hashes": hashes,
                "tokens": np.insert(
                    indices.astype(np.int32)[words.codes], eos_positions, indices[-1]
                ),
                "offsets": words.offsets + 2 * np.arange(len(words.offsets)),
            }


def _windows(block: Arrays, order: int) -> np.ndarray:
    """Return the window of ids at each token, truncated at the end of the text or a missing id."""
    ids = block["words"][0][block["tokens"]]
    windows = np.full((order, len(ids)), NO_WORD)
    windows[0] = ids
    windows[0, block["offsets"][1:] - 1] = NO_WORD
    ids[block["offsets"][:-1]] = NO_WORD
    for depth in range(1, order):
        windows[depth, :-depth] = ids[depth:] * (windows[depth - 1, :-depth] != NO_WORD)
    return windows


def _word_ids(ranks: np.ndarray, shard: int, n_shards: int) -> np.ndarray:
    """Assign ids without coordinating shards. Frequent words get small ids, which compress well."""
    return ranks * n_shards + shard + 1


def _sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``count``, which must be the last column, grouping by all other columns."""
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("count").alias("count"))


def _count_words(texts: DataFrame, settings: NgramSettings, path: str) -> Vocabulary:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = n_bytes // (_BYTES_PER_TOKEN * settings.shard_tokens) + 1

    def count_tokens(batches: Batches) -> Batches:
        for block in _token_blocks(batches):
            target_tokens = np.delete(block["tokens"], block["offsets"][:-1])
            counts = np.bincount(target_tokens, minlength=len(block["hashes"]))
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {"hash": block["hashes"][seen], "count": counts[seen]}
            )

    def write_vocabulary_shard(totals: pa.Table) -> pa.Table:
        shard = totals["shard"][0].as_py()
        totals = totals.sort_by("hash")
        hashes = totals["hash"].to_numpy()
        counts = totals["count"].to_numpy()
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        negated_counts, n_words = np.unique(-counts, return_counts=True)
        arrays = encode_sequence("hashes", hashes) | {
            "shard": np.array([shard]),
            "ranks": ranks.astype(np.uint32),
            "counts": -negated_counts,
            "last_ranks": np.cumsum(n_words) - 1,
        }
        summary = [
            shard,
            write_shard(path, shard, arrays),
            int(counts.sum()),
            len(counts),
        ]
        return pa.table([[value] for value in summary], list(summary_schema))

    summary_schema = _SHARD_FILES_SCHEMA | {
        "n_tokens": "bigint",
        "n_distinct": "bigint",
    }
    word_counts = _sum_counts(
        texts.mapInArrow(count_tokens, "hash bigint, count bigint")
    )
    sharded = word_counts.withColumn("shard", (col("hash") % n_shards).cast("int"))
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    summaries = by_shard.applyInArrow(
        write_vocabulary_shard, to_ddl(summary_schema)
    ).toArrow()
    totals = [
        int(summaries[name].to_numpy().sum()) for name in ("n_tokens", "n_distinct")
    ]
    return Vocabulary(settings, Shards.of(path, n_shards, summaries), *totals)


def _count_ngrams(
    texts: DataFrame,
    vocabulary: Vocabulary,
    min_count: int = 1,
    order: int | None = None,
) -> DataFrame:
    """Count unpruned n-grams of up to ``order`` words that occur at least ``min_count`` times."""
    settings = vocabulary.settings
    order, meets_min_count = order or settings.order, col("count") >= min_count
    columns = [*[f"word_{i}" for i in range(order)], "count"]
    unigrams = vocabulary.counts_by_id(texts.sparkSession).filter(meets_min_count)
    unigrams = unigrams.withColumns(dict.fromkeys(columns[1:-1], lit(NO_WORD))).select(
        columns
    )
    if order == 1 or unigrams.isEmpty():
        return unigrams

    def count_block(block: Arrays) -> pa.RecordBatch:
        # Prune rare words early: an n-gram can't occur more often than any of its words.
        ids, counts = block["words"]
        ids[counts < min_count] = NO_WORD
        ngram_counts = np.hstack(
            list(ngram_trie.count_prefixes(_windows(block, order)))
        )
        return pa.record_batch(list(ngram_counts), columns)

    totals = _sum_counts(
        vocabulary.map_blocks(
            texts, count_block, to_ddl(dict.fromkeys(columns, "bigint"))
        )
    )
    return totals.filter(
        meets_min_count & (col("count") > settings.discount)
    ).unionByName(unigrams)


def _build_trie(
    texts: DataFrame, vocabulary: Vocabulary, layout: TrieLayout, path: str
) -> tuple[TrieLayout, Shards]:
    """Write all n-grams using a single shuffle, packing windows into one row per block and shard."""
    settings = vocabulary.settings
    columns = [*[f"word_{i}" for i in range(settings.order)], "count"]
    shuffle_schema = {"shard": "int"} | dict.fromkeys(
        columns, f"array<{vocabulary.id_type}>"
    )
    summary_schema = _SHARD_FILES_SCHEMA | {"claims": "array<array<bigint>>"}

    def partition_windows(block: Arrays) -> pa.RecordBatch:
        windows = _windows(block, settings.order)
        window_counts = ngram_trie.sum_windows(windows, np.ones_like(windows[0]))
        shard_lists = lists_by_key(
            layout.shard_of(window_counts), window_counts, vocabulary.id_type
        )
        return pa.record_batch(shard_lists, list(shuffle_schema))

    def write_trie_shard(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        ngram_counts = from_lists(group.select(columns))
        ngram_counts = ngram_trie.sum_windows(ngram_counts[:-1], ngram_counts[-1])
        ngram_counts = ngram_trie.sum_prefixes(ngram_counts, settings.discount)
        ngram_counts = layout.nodes_of(shard, ngram_counts)
        arrays = ngram_trie.build_trie(ngram_counts, settings.discount, settings.bits)
        context_stats = pa.array(
            [list(layout.claims_of(shard, ngram_counts))],
            pa.list_(pa.list_(pa.int64())),
        )
        return pa.table(
            [[shard], [write_shard(path, shard, arrays)], context_stats],
            list(summary_schema),
        )

    # Add a placeholder row per shard: even a shard with no n-grams of its own needs the frequent
    # contexts that are routed to it.
    all_shards = texts.sparkSession.range(layout.n_shards).selectExpr(
        "int(id) AS shard"
    )
    sharded = vocabulary.map_blocks(texts, partition_windows, to_ddl(shuffle_schema))
    sharded = sharded.unionByName(all_shards, allowMissingColumns=True)
    by_shard = sharded.repartitionById(layout.n_shards, "shard").groupBy("shard")
    summaries = by_shard.applyInArrow(
        write_trie_shard, to_ddl(summary_schema)
    ).toArrow()
    context_stats = pc.list_flatten(summaries["claims"]).to_pylist()
    return layout.with_claims(context_stats, settings.discount), Shards.of(
        path, layout.n_shards, summaries
    )


def _score_block(block: Arrays, vocabulary: Vocabulary) -> pa.RecordBatch:
    offsets = block["offsets"]
    counts = block["words"][1][block["tokens"]]
    unigram_probs = (counts + 1) / (vocabulary.n_tokens + vocabulary.n_distinct + 1)

    backoffs = ngram_trie.code_values(vocabulary.settings.bits)
    discounted_probs = np.append(0.0, backoffs)
    probs = unigram_probs.copy()
    for depth in range(1, vocabulary.settings.order):
        backoff_codes, prob_codes = block["codes"][2 * depth - 2 : 2 * depth, :-depth]
        probs[depth:] = (
            discounted_probs[prob_codes] + backoffs[backoff_codes] * probs[depth:]
        )

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        values[offsets[:-1]] = 0
        return np.add.reduceat(values, offsets[:-1])

    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], mask=block["lacks_id"]),
            "n_tokens": np.diff(offsets) - 1,
            "n_known": sum_per_doc(np.sign(counts)),
            "base_score": sum_per_doc(np.log10(unigram_probs)),
            # Clip: rounding can push the discounted probability plus the backoff term just above 1.
            "score": sum_per_doc(np.log10(np.minimum(probs, 1))),
        }
    )
