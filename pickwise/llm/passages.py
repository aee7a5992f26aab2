"""Remove passages that an earlier document has too, with sharded Aho-Corasick automata.

One automaton of all recurring passages would fit no machine, and streaming every document through every part of it
would be quadratic. So the documents are sharded, and each shard gets an automaton of just the passages it may hold:

1. A window's anchor is the least hash of the short phrases in it. Equal windows have equal anchors and neighbouring
   windows mostly share one, so comparing a few anchors across shards rules out most of the text.
2. The hashes of the other windows are compared across shards, which tells in what document each first occurs.
3. Each shard picks enough of its later windows to cover all of them, and their words are quoted from those documents.
4. Each shard compiles its quotations into an automaton and streams all its documents through it. A word is removed
   only where it is confirmed to lie in a word-for-word copy of a quotation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pickwise.llm.arrays import (
    sizes_to_offsets,
    hash_to_bucket,
    run_start_mask,
    covered,
    flat,
    index_in,
    list_sizes,
    lists,
    group_into_lists,
    mix64,
)
from pickwise.llm.tasks import Shards, group_count
from pickwise.llm.words import TokenizedTexts, compute_ngram_hashes

_SHARD_KEYS_SCHEMA = "bucket bigint, shard bigint, keys array<bigint>, first_ids array<bigint>, in_several array<boolean>"
_DUPLICATE_KEYS_SCHEMA = (
    "shard bigint, keys array<bigint>, first_ids array<bigint>, first_shards array<int>"
)
_SOURCE_KEY_COLUMNS = ["shard", "first_id", "key"]
_PASSAGE_REQUEST_SCHEMA = "shard bigint, first_id bigint, key bigint, reader bigint"
_PASSAGE_SCHEMA = "shard bigint, first_id bigint, key bigint, passage binary"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>, kept_text binary"

_SHARDS_PER_BUCKET = 2
# The automata spell a word as one of few letters, since they search a node's children one by one.
_LETTER_BITS = 5
_NO_ID = np.iinfo(np.int64).min


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove each word that lies in ``window`` consecutive words which a document with a smaller id has too.

    Words lie between ASCII white space and are compared as they are; windows are judged on the input. Each row gives
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` runs of words, and ``kept_text``: the other words, joined by
    single spaces.

    A null or empty text has no words. A passage that repeats only within a document stays, and so rows that share an
    id take nothing from each other. A row without an id neither loses words nor costs others any. Other columns are
    ignored, and no documents give no rows. A text of any length is judged whole.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    shards = Shards.of(docs, shard_bytes)
    steps = _ShardProcessor(
        window, group_count(docs.sparkSession, shards.count, _SHARDS_PER_BUCKET)
    )

    anchors = shards.each(steps.list_anchors, _SHARD_KEYS_SCHEMA).groupBy("bucket")
    anchors = anchors.applyInArrow(
        lambda listed: _find_duplicate_keys(listed, later_only=False),
        _DUPLICATE_KEYS_SCHEMA,
    )
    windows = shards.each_with(
        anchors.select("shard", "keys"), steps.list_windows, _SHARD_KEYS_SCHEMA
    ).groupBy("bucket")
    windows = windows.applyInArrow(
        lambda listed: _find_duplicate_keys(listed, later_only=True),
        _DUPLICATE_KEYS_SCHEMA,
    )
    chosen = shards.each_with(windows, steps.choose_passages, _PASSAGE_REQUEST_SCHEMA)
    # Both uses of these rows read the same columns under the same filter, and so share one shuffle of them.
    wanted = chosen.where(
        " AND ".join(f"{name} IS NOT NULL" for name in _SOURCE_KEY_COLUMNS)
    ).repartition(*_SOURCE_KEY_COLUMNS)

    # A passage is quoted once, however many shards want it.
    quoted = shards.each_with(
        wanted.groupBy(*_SOURCE_KEY_COLUMNS).min("reader"),
        steps.quote_passages,
        _PASSAGE_SCHEMA,
    )
    passages = wanted.join(quoted, _SOURCE_KEY_COLUMNS).selectExpr(
        "reader AS shard", "first_id", "passage"
    )
    cleaned = shards.each_with(passages, steps.remove_passages, _RESULT_SCHEMA)
    return cleaned.withColumn("kept_text", cleaned["kept_text"].cast("string"))


@dataclass(frozen=True)
class _ShardProcessor:
    """What is done to each shard."""

    window: int
    buckets: int

    def list_anchors(self, shard: int, docs: pa.Table) -> pa.Table:
        words, starts, ids = self._windows(docs)
        anchors = self._anchors(words)[starts]
        is_new = run_start_mask(anchors) | run_start_mask(ids)
        return self._listed(shard, anchors[is_new], ids[is_new])

    def list_windows(self, shard: int, docs: pa.Table, recurring: pa.Table) -> pa.Table:
        words, starts, ids = self._windows(docs)
        may_recur = index_in(self._anchors(words)[starts], flat(recurring["keys"])) >= 0
        return self._listed(
            shard,
            compute_ngram_hashes(words.hashes, self.window)[starts[may_recur]],
            ids[may_recur],
        )

    def choose_passages(
        self, shard: int, docs: pa.Table, recurring: pa.Table
    ) -> pa.Table:
        """Of each run of windows that occur earlier: the first, those that follow it without overlap, and the last."""
        words, starts, ids = self._windows(docs)
        keys, first_ids, first_shards = (
            flat(recurring[name]) for name in ("keys", "first_ids", "first_shards")
        )
        entries = index_in(
            compute_ngram_hashes(words.hashes, self.window)[starts], keys
        )
        known = np.flatnonzero(entries >= 0)
        later = known[first_ids[entries[known]] < ids[known]]

        numbers = np.arange(len(later))
        opens_run = run_start_mask(starts[later] - numbers)
        place_in_run = numbers - np.maximum.accumulate(numbers * opens_run)
        chosen = np.unique(
            entries[later[(place_in_run % self.window == 0) | np.roll(opens_run, -1)]]
        )
        wanted = {
            "shard": first_shards[chosen].astype(np.int64),
            "first_id": first_ids[chosen],
            "key": keys[chosen],
        }
        return pa.table(wanted | {"reader": np.full(len(chosen), shard)})

    def quote_passages(self, _shard: int, docs: pa.Table, wanted: pa.Table) -> pa.Table:
        words, starts, ids = self._windows(
            docs.filter(pc.is_in(docs["doc_id"], wanted["first_id"]))
        )
        entries = index_in(
            compute_ngram_hashes(words.hashes, self.window)[starts],
            wanted["key"].to_numpy(),
        )
        known = np.flatnonzero(entries >= 0)
        own = known[wanted["first_id"].to_numpy()[entries[known]] == ids[known]]
        found, firsts = np.unique(entries[own], return_index=True)
        places = starts[own[firsts], None] + np.arange(self.window)
        passages = _join_words(words, places.ravel(), np.full(len(found), self.window))
        return (
            wanted.select(_SOURCE_KEY_COLUMNS)
            .take(found)
            .append_column("passage", passages)
        )

    def remove_passages(
        self, _shard: int, docs: pa.Table, passages: pa.Table
    ) -> pa.Table:
        words = TokenizedTexts.of(docs["text"].combine_chunks())
        starts, first_ids = np.fromiter(
            self._occurrences(words, passages), (np.int64, 2)
        ).T
        ids = docs["doc_id"].fill_null(_NO_ID).to_numpy()
        rows = words.owners[starts]
        starts = starts[
            (first_ids < ids[rows]) & (starts + self.window <= words.bounds[rows + 1])
        ]
        is_removed = covered(len(words), starts, starts + self.window)
        n_removed = words.count_where(is_removed)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": words.runs(is_removed),
                "kept_text": _join_words(
                    words, np.flatnonzero(~is_removed), words.counts - n_removed
                ),
            }
        )

    def _occurrences(
        self, words: TokenizedTexts, passages: pa.Table
    ) -> Iterator[tuple[int, int]]:
        """The first word of every copy of a passage, and the id of the document that has that passage first."""
        if not len(passages):
            return
        first_ids = dict(
            zip(passages["passage"].to_pylist(), passages["first_id"].to_pylist())
        )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        letters = _encode_words_as_chars(
            TokenizedTexts.of(passages["passage"].combine_chunks())
        )
        for start in range(0, len(letters), self.window):
            automaton.add_word(letters[start : start + self.window])
        automaton.make_automaton()

        text = _join_words(words, np.arange(len(words)), [len(words)])[0].as_py()
        offsets = memoryview(sizes_to_offsets(words.ends - words.starts + 1))
        for last, _ in automaton.iter(_encode_words_as_chars(words)):
            start = last + 1 - self.window
            if (
                first_id := first_ids.get(text[offsets[start] : offsets[last + 1] - 1])
            ) is not None:
                yield start, first_id

    def _windows(self, docs: pa.Table) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """The words of the rows that have an id, and the first word and the id of each of their windows."""
        docs = docs.filter(pc.is_valid(docs["doc_id"]))
        words = TokenizedTexts.of(docs["text"].combine_chunks())
        starts = words.window_starts(self.window)
        return words, starts, docs["doc_id"].to_numpy()[words.owners[starts]]

    def _anchors(self, words: TokenizedTexts) -> np.ndarray:
        done = max(1, 2 * self.window // 5)
        least = compute_ngram_hashes(words.hashes, done)
        phrases = 1
        while done < self.window:
            step = min(phrases, self.window - done)
            least = np.minimum(least[:-step], least[step:])
            done, phrases = done + step, phrases + step
        # Least hashes are small; scrambled, they fill all buckets alike.
        return mix64(least)

    def _listed(self, shard: int, keys: np.ndarray, ids: np.ndarray) -> pa.Table:
        """Each key of a shard once, with its smallest id and whether it has others; a common key so costs little."""
        keys, places = np.unique(keys, return_inverse=True)
        first_ids, in_several = _min_ids(places, ids, len(keys))
        buckets, entries = group_into_lists(
            hash_to_bucket(keys, self.buckets),
            keys=keys,
            first_ids=first_ids,
            in_several=in_several,
        )
        return pa.table(
            {"bucket": buckets, "shard": np.full(len(buckets), shard), **entries}
        )


def _find_duplicate_keys(listed: pa.Table, later_only: bool) -> pa.Table:
    """Tell shards which of their keys occur under several ids, or only those that they have under a later id."""
    keys, ids, in_several = (
        flat(listed[name]) for name in ("keys", "first_ids", "in_several")
    )
    shards = np.repeat(listed["shard"].to_numpy(), list_sizes(listed["keys"]))
    distinct, places = np.unique(keys, return_inverse=True)
    first_ids, recurs = _min_ids(places, ids, len(distinct))
    recurs[places[in_several]] = True
    is_first = ids == first_ids[places]
    first_shards = np.zeros(len(distinct), np.int64)
    np.maximum.at(first_shards, places[is_first], shards[is_first])

    told = np.flatnonzero(in_several | ~is_first if later_only else recurs[places])
    firsts = {
        "first_ids": first_ids[places[told]],
        "first_shards": first_shards[places[told]].astype(np.int32),
    }
    addresses, contents = group_into_lists(shards[told], keys=keys[told], **firsts)
    return pa.table({"shard": addresses, **contents})


def _min_ids(
    places: np.ndarray, ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id at each place, and whether there are others."""
    first_ids = np.full(size, np.iinfo(np.int64).max)
    has_others = np.zeros(size, bool)
    np.minimum.at(first_ids, places, ids)
    has_others[places[ids != first_ids[places]]] = True
    return first_ids, has_others


def _join_words(
    words: TokenizedTexts, places: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    """The words at ``places``, in groups of the given sizes, each joined by single spaces."""
    return pc.binary_join(
        lists(sizes_to_offsets(sizes), words.strings(places).cast(pa.binary())), b" "
    )


def _encode_words_as_chars(words: TokenizedTexts) -> str:
    return (
        ((words.hashes.view(np.uint64) >> (64 - _LETTER_BITS)) + ord("A"))
        .astype(np.uint8)
        .tobytes()
        .decode()
    )
