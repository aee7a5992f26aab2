"""A language model with contexts of variable length: a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are first spelt in the numbers of a vocabulary. All later steps work on those, and shuffle compressed parcels.

The common contexts, which precede a fixed share of all tokens, are few and go to every task. What follows them grows
with the corpus. Those counts stay in a table, cut into buckets by the next word; a bucket then holds all that the
chance of its words depends on.

All other contexts lie on branches that hang from the common ones. They are counted, tested and kept in a second table,
cut into buckets by branch. To be scored, a token travels to the bucket of its branch and, unless that hangs from the
root, on to the bucket of its word.

Contexts that end in different tokens have only the root in common. So the work is done in waves, by that token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence, xxhash64

from pickwise.llm.arrays import (
    hash_to_bucket,
    run_start_mask,
    flat,
    index_in,
    lists,
    sizes_to_group_ids,
    mix64,
)
from pickwise.llm.branches import Branches, match_longest_contexts
from pickwise.llm.contexts import (
    COUNT_LAYOUT,
    ROOT,
    ContextTree,
    Counts,
    Pairs,
    Paths,
    Smoothing,
    frequent_contexts,
    count_pairs,
    word_keys,
)
from pickwise.llm.parcels import (
    PayloadLayout,
    floats_to_bits,
    bits_to_floats,
    restore_request_order,
)
from pickwise.llm.tasks import Shards, group_count, materialize
from pickwise.llm.vocabulary import END, MIN_GROUPS, UNKNOWN, Vocabulary
from pickwise.model.arrays import retain_freed_memory
from pickwise.model.passes import sum_over_partitions

_MESSAGE_SCHEMA = "bucket bigint, lane bigint, sender bigint, parcel binary"
_COUNTS_SCHEMA = "bucket bigint, lanes bigint, wave bigint, parcel binary"
_BRANCHES_SCHEMA = "bucket bigint, part bigint, keys array<bigint>, varieties array<bigint>, stems array<int>, parcel binary"
_BASE_SCORES_SCHEMA = (
    "row_no bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
)

# The more text is counted at once, the more of its pairs are repeats that needn't be shuffled.
_SHARD_BYTES = 6 * 2**20
_BUCKET_TOKENS = 2**20
_TOKEN_BYTES = 7


@dataclass(frozen=True)
class TreeSettings:
    """A context of up to ``max_depth`` tokens is tested if it precedes at least ``min_count`` tokens.

    It is retained if what follows it diverges by ``min_divergence`` nats per token from what follows its parent. That
    is measured leaving each token out of the counts in turn, since sparse counts always look different.

    Two settings divide the work and change no result. Contexts that precede ``min_share`` of all tokens go to every
    task. The branches are visited in ``waves``, each of which frees its shuffle files before the next begins.
    """

    max_depth: int = 4
    min_share: float = 1e-4
    min_count: int = 5
    min_divergence: float = 0.05
    discount: float = 0.8
    strength: float = 10.0
    waves: int = 3


@dataclass(frozen=True)
class BucketSalting:
    """How many tasks share the work of each of the ``buckets``: ``copies``, or for a ``crowded`` one a multiple.

    Only the buckets of common words are listed, so this stays small in a corpus of any size.
    """

    buckets: int
    crowded: np.ndarray
    multiples: np.ndarray
    copies: int = 1

    def of(self, buckets: np.ndarray) -> np.ndarray:
        return (
            self.copies * np.append(self.multiples, 1)[index_in(buckets, self.crowded)]
        )

    def addresses(self, symbols: np.ndarray) -> np.ndarray:
        return hash_to_bucket(word_keys(symbols), self.buckets)

    def post(
        self, sender: int, layout: PayloadLayout, symbols: np.ndarray, *more: np.ndarray
    ) -> pa.Table:
        """Entries as mail to the buckets of their symbols."""
        buckets, contents = layout.post(self.addresses(symbols), [symbols, *more])
        return _build_messages(
            buckets, mix64(np.array([sender])) % self.of(buckets), sender, contents
        )


@dataclass(frozen=True)
class EncodedCorpus:
    """Texts as ``Vocabulary.encode`` gives them."""

    shards: DataFrame
    n_bytes: int
    vocabulary: Vocabulary

    def each(
        self, step: Callable[[int, pa.Array, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """What ``step(shard, doc_ids, tokens)`` gives for every shard."""
        layout = PayloadLayout([self.vocabulary.token_bytes])

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            retain_freed_memory()
            for row in (
                batch.slice(place, 1)
                for batch in batches
                for place in range(len(batch))
            ):
                (tokens,), _ = layout.unpack(row["tokens"])
                yield from step(
                    row["shard"][0].as_py(), row["doc_ids"].flatten(), tokens
                ).to_batches()

        return self.shards.mapInArrow(run, schema)

    def joined(self, other: EncodedCorpus) -> EncodedCorpus:
        apart = (
            part.shards.withColumn("shard", 2 * col("shard") + odd)
            for odd, part in enumerate((self, other))
        )
        return EncodedCorpus(
            reduce(DataFrame.union, apart),
            self.n_bytes + other.n_bytes,
            self.vocabulary,
        )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. ``suffixes`` maps each common context to its longest retained suffix.

    ``counts`` holds what follows the common contexts, and ``branches`` what follows all other retained ones. A model
    that was fitted in this application still has its ``training`` texts.
    """

    vocabulary: Vocabulary
    smoothing: Smoothing
    suffixes: np.ndarray
    counts: DataFrame
    lanes: BucketSalting
    branches: DataFrame
    settings: TreeSettings
    training: EncodedCorpus | None = None

    @property
    def train_tokens(self) -> int:
        return int(self.smoothing.totals[ROOT])

    def score(
        self,
        docs: DataFrame,
        shard_bytes: int = _SHARD_BYTES,
        with_training: bool = False,
    ) -> DataFrame:
        """Per row: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), and two log10 chances of the whole text.

        ``score`` is the tree's, and ``base_score`` that of its root alone: the add-one unigram model. A null or empty
        text is the end token alone. Each row is scored by its text, however long, repeated rows and null ids too. Other
        columns are ignored, and no documents give no rows.

        ``with_training`` also scores the rows that the model was fitted on, without reading their texts again.
        """
        corpus, smoothing = (
            EncodedCorpus(*self.vocabulary.encode(docs, shard_bytes), self.vocabulary),
            self.smoothing,
        )
        if with_training:
            if self.training is None:
                raise ValueError("a loaded model doesn't have its training texts")
            corpus = corpus.joined(self.training)

        def at_root(shard: int, doc_ids: pa.Array, tokens: np.ndarray) -> pa.Table:
            per_token = {
                "n_known": tokens != UNKNOWN,
                "base_score": np.log10(smoothing.at_root(tokens)),
            }
            # Without training texts, not even the end is known.
            per_token["n_known"] &= smoothing.totals[ROOT] > 0
            bounds = np.append(0, np.flatnonzero(tokens == END) + 1)
            rows = {
                "row_no": shard << 32 | np.arange(len(doc_ids)),
                "doc_id": doc_ids,
                "n_tokens": np.diff(bounds),
            }
            return pa.table(
                rows
                | {
                    name: np.add.reduceat(values, bounds[:-1])
                    for name, values in per_token.items()
                }
            )

        shares = [
            materialize(self._score_wave(corpus, wave), "scores")
            for wave in range(self.settings.waves)
        ]
        scores = (
            reduce(DataFrame.union, shares)
            .groupBy("row_no")
            .agg(F.sum("score").alias("score"))
        )
        return (
            corpus.each(at_root, _BASE_SCORES_SCHEMA)
            .join(scores.hint("merge"), "row_no")
            .drop("row_no")
        )

    def _score_wave(self, corpus: EncodedCorpus, wave: int) -> DataFrame:
        """Per ``row_no``, the ``score`` of its tokens that belong to this wave."""
        smoothing = self.smoothing
        suffixes = self.suffixes
        paths_of = _make_wave_path_extractor(self.vocabulary, self.settings, wave)
        copies = math.ceil(
            max(
                1,
                corpus.n_bytes
                / _TOKEN_BYTES
                / (2 * _BUCKET_TOKENS * self.lanes.buckets),
            )
        )
        lanes = replace(self.lanes, copies=copies)
        n_buckets = _branch_bucket_count(self.lanes, self.settings)
        to_branch = PayloadLayout(
            [*[self.vocabulary.token_bytes] * (1 + self.settings.max_depth), 4]
        )
        to_word = PayloadLayout([self.vocabulary.token_bytes, 4, 8, 4, 4])

        def send(shard: int, _doc_ids: pa.Array, tokens: np.ndarray) -> pa.Table:
            places, paths = paths_of(tokens)
            # A token whose context stays among the common ones has no branch, and may pass through any bucket.
            keys, (_, leaving) = mix64(
                shard << 32 | places
            ), smoothing.contexts.departures(paths)
            keys[leaving.rows] = leaving.keys
            texts = sizes_to_group_ids(
                np.diff(
                    np.searchsorted(places, np.flatnonzero(tokens == END), "right"),
                    prepend=0,
                )
            )
            buckets, contents = to_branch.post(
                hash_to_bucket(keys, n_buckets), [*paths.tokens, texts]
            )
            return _build_messages(
                buckets, np.full(len(buckets), shard % copies), shard, contents
            )

        def at_branches(key: tuple, mail: pa.Table, known: pa.Table) -> pa.Table:
            (*tokens, texts), bounds = to_branch.unpack(mail["parcel"])
            paths = Paths(np.stack(tokens))
            row_nos = np.repeat(mail["sender"], np.diff(bounds)) << 32 | texts
            stems, leaving = smoothing.contexts.departures(paths)
            stems, (offsets, factors) = suffixes[stems], match_longest_contexts(
                paths, leaving, known, smoothing
            )

            done = np.flatnonzero(stems == ROOT)
            rest = np.flatnonzero(stems != ROOT)
            sums = _sum_log_probabilities(
                row_nos[done],
                offsets[done] + factors[done] * smoothing.at_root(paths.symbols[done]),
            )
            finished = {
                name: lists([0, len(values)], values)
                for name, values in zip(("row_nos", "scores"), sums)
            }
            entries = (
                values[rest]
                for values in (
                    paths.symbols,
                    stems,
                    row_nos,
                    floats_to_bits(offsets),
                    floats_to_bits(factors),
                )
            )
            sender = key[0].as_py() * copies + key[1].as_py()
            along = pa.table(
                {
                    "bucket": [sender % lanes.buckets],
                    "lane": [key[1].as_py()],
                    **finished,
                }
            )
            return pa.concat_tables(
                [lanes.post(sender, to_word, *entries), along],
                promote_options="default",
            )

        def at_words(mail: pa.Table, known: pa.Table) -> pa.Table:
            (symbols, stems, row_nos, offsets, factors), _ = to_word.unpack(
                mail["parcel"].drop_null()
            )
            asked = Pairs(symbols, stems)
            at_stems = smoothing.chances(Counts.of(known), asked.symbols, asked.states)[
                asked.codes
            ]
            sums = _sum_log_probabilities(
                row_nos, bits_to_floats(offsets) + bits_to_floats(factors) * at_stems
            )
            finished = flat(mail["row_nos"]), flat(mail["scores"])
            return pa.table(list(map(np.append, sums, finished)), ["row_no", "score"])

        branches, counts = (
            table.where(col("wave") == wave)
            for table in (self.branches.drop("stems"), self.counts)
        )
        sent = corpus.each(send, _MESSAGE_SCHEMA).groupBy("bucket", "lane")
        together = sent.cogroup(
            _replicate_per_salt(branches.withColumn("lanes", lit(1)), copies)
        )
        passed_on = together.applyInArrow(
            at_branches,
            f"{_MESSAGE_SCHEMA}, row_nos array<bigint>, scores array<double>",
        )
        together = passed_on.groupBy("bucket", "lane").cogroup(
            _replicate_per_salt(counts, copies)
        )
        scored = together.applyInArrow(at_words, "row_no bigint, score double")
        return scored.groupBy("row_no").agg(F.sum("score").alias("score"))


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Count all tokens of every ``text``: its words between ASCII white space, with A to Z folded, and one end.

    All counts are exact, and the tree doesn't depend on the partitioning. A null or empty text adds one end token, and
    a repeated row counts each time. Without documents, every token is unknown and has the chance 1.
    """
    texts = docs.select(col("text").cast("string"))
    vocabulary = Vocabulary.of(texts, 5 * _SHARD_BYTES)
    docs = (
        docs
        if "doc_id" in docs.columns
        else texts.withColumn("doc_id", xxhash64("text"))
    )
    corpus = EncodedCorpus(*vocabulary.encode(docs, _SHARD_BYTES), vocabulary)
    first_uncommon = vocabulary.first_rarer_than(
        settings.min_share / 2 * vocabulary.n_tokens
    )
    candidates = _find_candidate_contexts(corpus, settings, first_uncommon)
    contexts = ContextTree.of(candidates, first_uncommon)
    lanes = _plan_salting(texts, candidates)
    counts = _count_next_symbols(corpus, contexts, lanes, settings)
    nothing = np.zeros(len(contexts))

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for seen in _iter_count_payloads(batches):
            yield 0, np.bincount(seen.states, seen.counts, len(contexts))
            yield 1, np.bincount(seen.states, minlength=len(contexts))

    summed = sum_over_partitions(counts, sizes)
    totals = summed.get(0, nothing)
    varieties = summed.get(1, nothing)
    steps = (vocabulary.firsts, vocabulary.counts)
    smoothing = Smoothing(
        contexts, totals, varieties, settings.discount, settings.strength, *steps
    )

    def gains(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for seen in _iter_count_payloads(batches):
            own = smoothing.chances(seen, seen.symbols, seen.states, left_out=1)
            parents = smoothing.chances(
                seen, seen.symbols, contexts.parents[seen.states], left_out=1
            )
            yield 0, np.bincount(
                seen.states, seen.counts * np.log(own / parents), len(contexts)
            )

    diverges = (
        sum_over_partitions(counts, gains).get(0, nothing)
        >= settings.min_divergence * totals
    )
    grown = [
        _grow_wave(corpus, smoothing, counts, lanes, settings, wave)
        for wave in range(settings.waves)
    ]
    branches = reduce(DataFrame.union, grown)

    has_branch = np.zeros(len(contexts), bool)
    has_branch[branches.select(explode("stems")).distinct().toArrow()[0].to_numpy()] = (
        True
    )
    suffixes = contexts.pruned(diverges & (totals >= settings.min_count) | has_branch)
    return SuffixTree(
        vocabulary, smoothing, suffixes, counts, lanes, branches, settings, corpus
    )


def _grow_wave(
    corpus: EncodedCorpus,
    smoothing: Smoothing,
    counts: DataFrame,
    lanes: BucketSalting,
    settings: TreeSettings,
    wave: int,
) -> DataFrame:
    """Test all contexts on this wave's branches, and keep how often each symbol follows those that are retained.

    A bucket first asks for the chances at its stems, but only below the root and for branches that will be tested.
    """
    contexts = smoothing.contexts
    width = corpus.vocabulary.token_bytes
    paths_of = _make_wave_path_extractor(corpus.vocabulary, settings, wave)
    n_buckets = _branch_bucket_count(lanes, settings)
    to_branch = PayloadLayout([width] * (1 + settings.max_depth))
    to_word = PayloadLayout([width, 4])
    to_asker = PayloadLayout([4])

    def send(_shard: int, _doc_ids: pa.Array, tokens: np.ndarray) -> pa.Table:
        _, paths = paths_of(tokens)
        _, leaving = contexts.departures(paths)
        # Branches of the root travel in parcels of their own, which needn't be opened to ask.
        addresses = 2 * hash_to_bucket(leaving.keys, n_buckets) + (leaving.depths > 1)
        addresses, contents = to_branch.post(
            addresses, paths.tokens.take(leaving.rows, 1)
        )
        return pa.table(
            {"shard": addresses // 2, "asks": addresses % 2 == 1, "parcel": contents}
        )

    def opened(mail: pa.Table) -> tuple[Branches, np.ndarray, Pairs]:
        branches = Branches(
            Paths(np.stack(to_branch.unpack(mail["parcel"])[0])),
            contexts,
            settings.min_count,
        )
        below = np.flatnonzero(branches.stems != ROOT)
        return branches, below, Pairs(branches.symbols[below], branches.stems[below])

    def ask(bucket: int, mail: pa.Table) -> pa.Table:
        *_, asked = opened(mail.filter(mail["asks"]))
        return lanes.post(bucket, to_word, asked.symbols, asked.states)

    def answer(mail: pa.Table, known: pa.Table) -> pa.Table:
        columns, bounds = to_word.unpack(mail["parcel"])
        asked = Pairs(*columns)
        chances = floats_to_bits(
            smoothing.chances(Counts.of(known), asked.symbols, asked.states, left_out=1)
        )[asked.codes]
        return pa.table(
            {
                "shard": mail["sender"],
                "bucket": mail["bucket"],
                "parcel": to_asker.pack([chances], bounds),
            }
        )

    def grow(bucket: int, mail: pa.Table, answers: pa.Table) -> pa.Table:
        (branches, below, asked), ((answered,), _) = opened(mail), to_asker.unpack(
            answers.sort_by("bucket")["parcel"]
        )
        chances = smoothing.at_root(branches.symbols, left_out=1)
        chances[below] = bits_to_floats(
            restore_request_order(answered, lanes.addresses(asked.symbols))
        )[asked.codes]
        grown = branches.grow(chances, smoothing, settings.min_divergence)
        return grown.add_column(
            0, "bucket", [np.full(len(grown), bucket)]
        ).combine_chunks()

    mail = corpus.each(send, "shard bigint, asks boolean, parcel binary")
    sent = Shards(mail.repartition("shard"), n_buckets, corpus.n_bytes)
    together = (
        sent.each(ask, _MESSAGE_SCHEMA)
        .groupBy("bucket", "lane")
        .cogroup(_replicate_per_salt(counts.where(col("wave") == wave)))
    )
    answers = together.applyInArrow(
        answer, "shard bigint, bucket bigint, parcel binary"
    )
    return materialize(
        sent.each_with(answers, grow, _BRANCHES_SCHEMA), "branches"
    ).withColumn("wave", lit(wave))


def _make_wave_path_extractor(
    vocabulary: Vocabulary, settings: TreeSettings, wave: int
) -> Callable[[np.ndarray], tuple]:
    """A function from a shard's tokens to the places and paths of those that belong to a wave."""
    first_rare = vocabulary.first_rarer_than(settings.min_count)

    def paths_of(tokens: np.ndarray) -> tuple[np.ndarray, Paths]:
        places = np.flatnonzero(np.roll(tokens, 1) % settings.waves == wave)
        return places, Paths.of(tokens, places, settings.max_depth, first_rare)

    return paths_of


def _branch_bucket_count(lanes: BucketSalting, settings: TreeSettings) -> int:
    return max(MIN_GROUPS, math.ceil(lanes.buckets / settings.waves))


def _sum_log_probabilities(
    row_nos: np.ndarray, chances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(row_nos))
    return row_nos[starts], np.add.reduceat(np.log10(chances), starts)


def _iter_count_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[Counts]:
    return (
        Counts.of(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _build_messages(
    buckets: np.ndarray, lanes: np.ndarray, sender: int, contents: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "bucket": buckets,
            "lane": lanes,
            "sender": np.full(len(buckets), sender),
            "parcel": contents,
        }
    )


def _replicate_per_salt(table: DataFrame, copies: int = 1) -> GroupedData:
    """A copy of each bucket's rows for every one of its ``lanes``."""
    every_lane = explode(sequence(lit(0), col("lanes").cast("bigint") * copies - 1))
    return table.withColumn("lane", every_lane).groupBy("bucket", "lane")


def _find_candidate_contexts(
    corpus: EncodedCorpus, settings: TreeSettings, first_uncommon: int
) -> pa.Table:
    """All contexts with ``min_share`` and some rarer ones, found in one pass.

    Each shard reports the contexts that have half that share in it. A context's unreported occurrences are then less
    than half that share of all tokens, so if it is frequent its reported ones reach the other half. At most
    2 / ``min_share`` contexts of each length can.
    """
    half = settings.min_share / 2

    def report(_shard: int, _doc_ids: pa.Array, tokens: np.ndarray) -> pa.Table:
        paths = Paths.of(tokens, slice(None), settings.max_depth, first_uncommon)
        return pa.Table.from_batches(frequent_contexts(paths, half))

    reported = corpus.each(
        report, "key bigint, parent_key bigint, depth bigint, count bigint"
    )
    summed = reported.groupBy("key", "parent_key", "depth").agg(
        F.sum("count").alias("count")
    )
    most = (
        summed.orderBy(desc("count"), "depth")
        .limit(1 + settings.max_depth * math.ceil(1 / half))
        .toArrow()
    )
    counts = most["count"].to_numpy()
    return most.filter(counts >= half * counts.max(initial=0))


def _plan_salting(texts: DataFrame, candidates: pa.Table) -> BucketSalting:
    """The commoner a bucket's words are, the more tasks share its work."""
    counts = candidates["count"].to_numpy()
    is_word = candidates["depth"].to_numpy() == 1
    n_tokens = counts.max(initial=1)
    buckets = group_count(texts.sparkSession, n_tokens, _BUCKET_TOKENS, MIN_GROUPS)
    listed, places = np.unique(
        hash_to_bucket(candidates["key"].to_numpy()[is_word], buckets),
        return_inverse=True,
    )
    multiples = 1 + (np.bincount(places, counts[is_word]) * buckets // n_tokens).astype(
        np.int64
    )
    return BucketSalting(buckets, listed[multiples > 1], multiples[multiples > 1])


def _count_next_symbols(
    corpus: EncodedCorpus,
    contexts: ContextTree,
    lanes: BucketSalting,
    settings: TreeSettings,
) -> DataFrame:
    """How often each symbol follows each context: a parcel per bucket and wave, and one of the wave -1 for the root."""
    waves = contexts.last_tokens() % settings.waves
    waves[ROOT] = -1

    def count(shard: int, _doc_ids: pa.Array, tokens: np.ndarray) -> pa.Table:
        paths = Paths.of(
            tokens, slice(None), max(contexts.depth, 1), len(contexts.by_word)
        )
        return lanes.post(
            shard, COUNT_LAYOUT, *count_pairs(tokens, contexts.departures(paths)[0])
        )

    def add_lane(mail: pa.Table) -> pa.Table:
        seen = Counts.of(mail)
        return lanes.post(0, COUNT_LAYOUT, seen.symbols, seen.states, seen.counts)

    def add_bucket(mail: pa.Table) -> pa.Table:
        seen = Counts.of(mail).with_suffixes(contexts)
        numbers = np.arange(-1, settings.waves)
        contents = pa.concat_arrays(
            [seen.parcel(waves[seen.states] == wave) for wave in numbers]
        )
        buckets = np.full(len(numbers), mail["bucket"][0].as_py())
        return pa.table(
            {
                "bucket": buckets,
                "lanes": lanes.of(buckets),
                "wave": numbers,
                "parcel": contents,
            }
        )

    per_lane = (
        corpus.each(count, _MESSAGE_SCHEMA)
        .groupBy("bucket", "lane")
        .applyInArrow(add_lane, _MESSAGE_SCHEMA)
    )
    return materialize(
        per_lane.groupBy("bucket").applyInArrow(add_bucket, _COUNTS_SCHEMA), "followers"
    )
