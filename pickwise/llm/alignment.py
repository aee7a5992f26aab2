"""Align the tokens that two tokenizers produce for the same texts, for cross-tokenizer distillation.

When a token of A and a token of B end at the same byte offset, they are *linked* and close a *group*: the tokens of a
group cover the same bytes on both sides. Link counts over a corpus give the best matching id of A for each id of B.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    inline,
    shiftleft,
    shiftright,
    try_validate_utf8,
)

from pickwise.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    flat,
    list_sizes,
    lists,
)
from pickwise.llm.tasks import rebatch_by_text_size, text_chunk_slices
from pickwise.llm.token_spans import TokenSpans, TokenizerPair
from pickwise.llm.words import cut, to_utf8_buffer

FIELDS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_ends": "array<int>",
    "b_ends": "array<int>",
    "groups": "string",
    "links": "struct<pairs array<bigint>, counts array<int>>",
}

# Each distinct word is aligned once per shard of text, and words are passed to the tokenizers in batches.
_SHARD_BYTES = 32 * 2**20
_WORDS_AT_ONCE = 8192
_ID_BITS = 32


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair | None = None,
    fields: Collection[str] = tuple(FIELDS),
) -> DataFrame:
    """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and the requested ``fields`` for each row, without a shuffle.

    - ``a_ids``, ``b_ids``: the token ids of the full text with a leading space. Special tokens are read as plain text.
    - ``a_ends``, ``b_ends``: the end byte offset of each token, including the leading space.
    - ``groups``: the token ids by group, e.g. ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the sorted distinct linked ``pairs``, encoded as ``a_id * 2 ** 32 + b_id``, and their ``counts``.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer can't encode it losslessly (e.g.
    B with U+2581). Each row is aligned independently, regardless of length, including duplicate rows and null ids.
    Other columns are ignored, and empty input produces empty output.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(tokenizers or TokenizerPair.load())
    )

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*tokenizers_bc.value)
        for shard in rebatch_by_text_size(batches, _SHARD_BYTES):
            chunks = text_chunk_slices(shard["text"])
            words, chunk_offsets = zip(
                *(pair.words(shard["text"][rows]) for rows in chunks)
            )
            words = pc.dictionary_encode(pa.concat_arrays(words))
            aligned = _align_words(pair, words.dictionary, fields)
            for rows, offsets, start in zip(
                chunks, chunk_offsets, sizes_to_offsets([x[-1] for x in chunk_offsets])
            ):
                columns = _aggregate_by_text(
                    aligned,
                    words.indices.to_numpy()[start : start + offsets[-1]],
                    offsets,
                    fields,
                )
                yield pa.record_batch({"doc_id": shard["doc_id"][rows], **columns})

    texts = docs.select(
        col("doc_id").cast("bigint"),
        try_validate_utf8(col("text").cast("string")).alias("text"),
    )
    schema = [
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint",
        *(f"{name} {FIELDS[name]}" for name in fields),
    ]
    return texts.mapInArrow(align_partition, ", ".join(schema))


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the total ``count`` and an ``is_best`` flag for each linked ``a_id`` and ``b_id``.

    ``is_best`` marks the pairs with the highest count per ``b_id``, including ties. In a linked pair, one token is a
    suffix of the other, so the result size is bounded by the vocabularies' total token length for any corpus size.
    """
    links = aligned.select(inline(arrays_zip("links.pairs", "links.counts")))
    link_counts = links.groupBy("pairs").agg(F.sum("counts").alias("count"))
    id_cols = shiftright("pairs", _ID_BITS).cast("int"), (
        col("pairs") % 2**_ID_BITS
    ).cast("int")
    pairs = link_counts.select(*id_cols, "count").toDF("a_id", "b_id", "count")
    return pairs.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_support(
    aligned: DataFrame, link_counts: DataFrame, column: str = "support"
) -> DataFrame:
    """Add each row's link statistics as ``column``, broadcasting the ``count_links`` table to avoid a shuffle.

    The struct holds ``n_links``, ``n_best`` (links flagged ``is_best``) and ``count_sum`` over all the row's links. A
    pair missing from the table has count 0 and isn't best. Rows without tokens get zeros. Other columns are preserved.
    """
    pair_key = shiftleft(col("a_id").cast("bigint"), _ID_BITS) + col("b_id")
    lookup = (
        link_counts.select(
            pair_key.alias("pair"), col("is_best").cast("bigint"), "count"
        )
        .toArrow()
        .sort_by("pair")
    )
    lookup_bc = aligned.sparkSession.sparkContext.broadcast(
        [np.append(0, values) for values in lookup.columns]
    )

    def compute_support(links: pa.Array) -> pa.Array:
        (keys, is_best, totals), (pairs, counts) = lookup_bc.value, map(
            flat, links.flatten()
        )
        indices = np.searchsorted(keys, pairs, "right") - 1
        offsets = sizes_to_offsets(list_sizes(links.field("pairs")))
        indices[keys[indices] != pairs] = 0
        weights = {
            "n_links": 1,
            "n_best": is_best[indices],
            "count_sum": totals[indices],
        }
        return pa.record_batch(
            {
                name: _segment_sums(counts * weight, offsets)
                for name, weight in weights.items()
            }
        ).to_struct_array()

    schema = "n_links bigint, n_best bigint, count_sum bigint"
    return aligned.withColumn(
        column, arrow_udf(compute_support, schema).asNondeterministic()("links")
    )


def _align_words(
    tokenizers: TokenizerPair, words: pa.Array, fields: Collection[str]
) -> pa.RecordBatch:
    """Return ``is_exact``, the counts and the ``fields`` for each word, with token lengths instead of end offsets."""
    output_columns = ["is_exact", "n_a", "n_b", "n_groups", *fields]
    batches = []
    for start in range(0, max(len(words), 1), _WORDS_AT_ONCE):
        a, b = tokenizers.spans(words[start : start + _WORDS_AT_ONCE])
        _, a_linked, b_linked = np.intersect1d(a.ends, b.ends, return_indices=True)
        offsets = np.searchsorted(a_linked, a.bounds)
        columns = {
            "is_exact": a.is_exact & b.is_exact,
            "n_groups": np.diff(offsets),
            "groups": _format_groups(a, b, a_linked, b_linked),
            "links": lists(
                offsets, a.ids[a_linked].astype(np.int64) << _ID_BITS | b.ids[b_linked]
            ),
        }
        for side, spans in {"a": a, "b": b}.items():
            columns[f"n_{side}"], columns[f"{side}_ids"] = np.diff(spans.bounds), lists(
                spans.bounds, spans.ids
            )
            columns[f"{side}_ends"] = lists(
                spans.bounds, np.diff(spans.ends, prepend=0).astype(np.int32)
            )
        batches.append(pa.record_batch(columns).select(output_columns))
    return pa.concat_batches(batches)


def _format_groups(
    a: TokenSpans, b: TokenSpans, a_linked: np.ndarray, b_linked: np.ndarray
) -> pa.Array:
    """Format each word's groups as a string, terminating every group with a semicolon."""
    group_ids = [
        np.searchsorted(linked, np.arange(len(spans.ids)))
        for spans, linked in ((a, a_linked), (b, b_linked))
    ]
    sep_codes = np.zeros(len(a.ids) + len(b.ids), np.int8)
    order = np.argsort(np.concatenate(group_ids), kind="stable")
    sep_codes[a_linked], sep_codes[len(a.ids) + b_linked] = 1, 2
    id_strings = pa.array(np.append(a.ids, b.ids)[order]).cast(pa.string())
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(
            id_strings, pa.array(list(",|;")).take(sep_codes[order]), ""
        )
    )
    return cut(data, offsets[a.bounds + b.bounds])


def _aggregate_by_text(
    aligned: pa.RecordBatch,
    words: np.ndarray,
    offsets: np.ndarray,
    fields: Collection[str],
) -> dict:
    """Aggregate word alignments by text. ``words`` indexes into ``aligned``, and ``offsets`` delimits the texts."""
    is_exact = (
        _segment_sums(
            ~aligned["is_exact"].take(words).to_numpy(zero_copy_only=False), offsets
        )
        == 0
    )
    word_rows, offsets = aligned.take(
        words[np.repeat(is_exact, np.diff(offsets))]
    ), sizes_to_offsets(np.diff(offsets) * is_exact)
    columns = {
        name: _segment_sums(word_rows[name].to_numpy(), offsets)
        for name in ("n_a", "n_b", "n_groups")
    }
    return columns | {
        name: _concat_word_field(name, word_rows[name], offsets) for name in fields
    }


def _concat_word_field(
    field: str, word_values: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Combine the per-word values of a field into one value per text."""
    if field == "groups":
        data, byte_offsets = to_utf8_buffer(word_values)
        return pc.ascii_rtrim(cut(data, byte_offsets[offsets]).cast(pa.string()), ";")
    values = flat(word_values)
    offsets = word_values.offsets.to_numpy()[offsets]
    if field == "links":
        return _count_pairs(values, offsets)
    if field.endswith("_ends"):
        ends = sizes_to_offsets(values)
        values = (ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        )
    return lists(offsets, values)


def _count_pairs(pairs: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    pairs = np.concatenate(
        [np.sort(segment) for segment in np.split(pairs, offsets[1:-1])]
    )
    is_run_start = run_start_mask(pairs)
    is_run_start[offsets[offsets < len(pairs)]] = True
    run_starts = np.flatnonzero(is_run_start)
    counts, offsets = np.diff(run_starts, append=len(pairs)).astype(
        np.int32
    ), np.searchsorted(run_starts, offsets)
    return pa.StructArray.from_arrays(
        [lists(offsets, pairs[run_starts]), lists(offsets, counts)], ["pairs", "counts"]
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])
