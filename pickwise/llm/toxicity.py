"""A positive-unlabelled toxicity classifier, trained on confirmed cases and the corpus without negative labels."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    try_divide,
    xxhash64,
)

from pickwise.llm.arrays import (
    factorize,
    flat,
    index_in,
    list_sizes,
    lists,
    sizes_to_group_ids,
)
from pickwise.llm.labels import mean_labels, sample_labelled_texts
from pickwise.llm.positive_unlabelled import SparseExamples, minimise_risk
from pickwise.llm.tasks import (
    rebatch_by_text_size,
    select_id_and_text,
    apply_text_udf,
    materialize,
    prefilter_by_ids,
)
from pickwise.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from pickwise.model.passes import sum_over_partitions

MIN_TOXICITY = 0.5

# A term is a whole word or a stem: a prefix of one of these byte lengths, shared by the word's inflected forms.
_STEM_LENGTHS = (5, 7)
_TERM_COUNT_BATCH_BYTES = 4 * 2**20

# Log-likelihood ratio thresholds for a term to become a candidate, and to be selected unconditionally.
_MIN_EVIDENCE = 1.5
_STRONG_EVIDENCE = 3.5


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``terms`` and the model ``parameters``: one weight per term, followed by the intercept."""

    terms: np.ndarray
    parameters: np.ndarray


def estimate_class_prior(labels: DataFrame, margin: float = 1.2) -> float:
    """Estimate the toxic fraction from the 0/1 ``label`` of a random sample, multiplying the odds by ``margin``.

    Underestimating the prior forces unlabelled toxic texts to be learnt as negatives; a slight overestimate is safe.
    """
    n_toxic, n_labelled = labels.agg(
        count_if(col("label") == 1), count("label")
    ).first()
    odds = margin * (n_toxic + 0.1) / (n_labelled - n_toxic + 1)
    return odds / (1 + odds)


def fit_toxicity(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    max_positives: int = 20_000,
    passes: int = 20,
) -> ToxicityModel:
    """Train on the ``docs`` whose ``doc_id`` is in ``confirmed_ids`` as positives, and all ``docs`` as unlabelled data.

    At most ``max_positives`` confirmed documents are used, sampled by a hash of their ids. The number of predictive
    terms is not capped, so no tie-breaking is needed. Term counts and each of the ``passes`` cover the whole
    corpus; the passes scan a small table of distinct feature vectors rather than the texts.

    Null ids never match, and duplicate positives count once. With no positives, every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the prior must lie between 0 and 1, got {prior}")
    docs = select_id_and_text(docs)
    toxic_ids = mean_labels(docs, confirmed_ids.select("doc_id", lit(1).alias("label")))
    toxic_docs = materialize(
        sample_labelled_texts(docs, toxic_ids, max_positives).distinct(), "positives"
    )
    if toxic_docs.isEmpty():
        return ToxicityModel(
            np.zeros(0, np.int64), np.array([math.log(prior / (1 - prior))])
        )

    terms, is_confident = _select_predictive_terms(
        toxic_docs.select("text"), docs.select("text"), prior
    )
    positives = toxic_docs.select("doc_id", _features_column(terms)).select(
        "doc_id", "features.*"
    )
    positives = _rows_to_examples(
        positives.orderBy(xxhash64(*positives.columns)).limit(max_positives).toArrow()
    )
    is_selected = is_confident | _explains_residual_positives(positives, is_confident)
    terms = terms[is_selected]
    positives = positives.with_columns(is_selected)
    features = docs.select(_features_column(terms)).select("features.*")
    unlabelled = materialize(features.groupBy("columns", "values").count(), "features")
    n_unlabelled = unlabelled.agg(F.sum("count")).first()[0]

    def compute_unlabelled_loss(parameters: np.ndarray) -> np.ndarray:
        def compute_batch_losses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                yield 0, _rows_to_examples(batch).loss_as_negatives(
                    parameters, batch["count"].to_numpy()
                )

        return sum_over_partitions(unlabelled, compute_batch_losses)[0] / n_unlabelled

    return ToxicityModel(
        terms,
        minimise_risk(positives, compute_unlabelled_loss, len(terms), prior, passes),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Set ``output_col`` to a score from 0 to 1 for the whole ``text``, leaving other columns unchanged. No shuffle.

    Every row is scored on its text alone, including duplicates and null ids. Null or empty texts get the lowest score.
    Empty input produces empty output.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_build_examples(texts, model.terms).chances(model.parameters))

    return docs.withColumn(output_col, apply_text_udf(col("text"), score, "double"))


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence."""
    rows, hashes = [words.owners], [words.hashes]
    for stem_length in _STEM_LENGTHS:
        long_word_indices = np.flatnonzero(words.ends - words.starts > stem_length)
        rows.append(words.owners[long_word_indices])
        hashes.append(
            ~words.hash_spans(
                words.starts[long_word_indices],
                words.starts[long_word_indices] + stem_length,
            )
        )
    return np.concatenate(rows), np.concatenate(hashes)


def _compute_term_strengths(
    words: TokenizedTexts, rows: np.ndarray, columns: np.ndarray
) -> SparseExamples:
    """Normalise term counts by text length, saturating near 1% of words, so stray terms don't add up in long texts."""
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    rows = packed_keys >> 32
    columns = packed_keys.astype(np.int32)
    return SparseExamples(
        len(words.counts),
        rows,
        columns,
        np.minimum(100 * counts / (words.counts[rows] + 50), 1),
    )


def _build_examples(texts: pa.Array, terms: np.ndarray) -> SparseExamples:
    words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS, lower=True)
    rows, hashes = _extract_terms(words)
    columns = index_in(hashes, terms)
    return _compute_term_strengths(words, rows[columns >= 0], columns[columns >= 0])


def _features_column(terms: np.ndarray) -> Column:
    def extract_features(texts: pa.Array) -> pa.StructArray:
        examples = _build_examples(texts, terms)
        offsets = np.searchsorted(examples.rows, np.arange(len(texts) + 1))
        fields = {
            "columns": lists(offsets, examples.columns),
            "values": lists(offsets, examples.values),
        }
        return pa.record_batch(fields).to_struct_array()

    return apply_text_udf(
        col("text"), extract_features, "columns array<int>, values array<double>"
    ).alias("features")


def _rows_to_examples(rows: pa.Table | pa.RecordBatch) -> SparseExamples:
    return SparseExamples(
        len(rows),
        sizes_to_group_ids(list_sizes(rows["columns"])),
        flat(rows["columns"]),
        flat(rows["values"]),
    )


def _explains_residual_positives(
    positives: SparseExamples, is_confident: np.ndarray
) -> np.ndarray:
    """Flag terms whose strength sums to at least 1 over the positives that high-confidence terms leave unexplained.

    Any other low-confidence term would only help the model overfit the positives.
    """
    explained = np.minimum(positives.weighed(is_confident), 1)
    return (
        np.bincount(
            positives.columns,
            positives.values * (1 - explained[positives.rows]),
            len(is_confident),
        )
        >= 1
    )


def _find_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Return each duplicated ``text`` and its ``count``, prefiltering by hash so that few unique texts are shuffled."""
    hashed = texts.select(xxhash64("text").alias("doc_id"), "text")
    is_duplicate = col("count") > 1
    candidates = prefilter_by_ids(
        hashed, hashed.groupBy("doc_id").count().where(is_duplicate)
    )
    return materialize(
        candidates.groupBy("text").count().where(is_duplicate), "repeats"
    )


def _estimate_distinct_ratio(sample: DataFrame, duplicates: DataFrame) -> float:
    """Estimate the ratio of distinct texts to rows in the population that ``sample`` was drawn from."""
    digest = xxhash64("text").alias("digest")
    copy_counts = sample.select(digest).join(
        duplicates.select(digest, "count"), "digest", "left"
    )
    return copy_counts.agg(avg(1 / coalesce("count", lit(1)))).first()[0]


def _select_predictive_terms(
    toxic_texts: DataFrame, all_texts: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms that predict toxicity and a high-confidence mask, using a Poisson test against the corpus.

    Each text is weighted by the term's strength in it. Otherwise a few long toxic texts would add all their rare words.
    Duplicate texts count once in the toxic set, the corpus and the prior.
    """
    distinct_toxic = toxic_texts.distinct()
    duplicates = _find_duplicate_texts(all_texts)
    # Count every row, then cancel out the extra copies with negative weights.
    weighted = all_texts.withColumn("weight", lit(1)).union(
        duplicates.select("text", 1 - col("count"))
    )
    n_rows, n_texts = weighted.agg(count_if(col("weight") > 0), F.sum("weight")).first()
    toxic_fraction = (
        prior * n_rows * _estimate_distinct_ratio(toxic_texts, duplicates) / n_texts
    )

    strength = col("strength")
    observed = col("found")
    expected = col("expected")
    toxic_stats = _aggregate_term_stats(
        distinct_toxic.withColumn("weight", lit(1))
    ).where(col("texts") > 1)
    baseline = _aggregate_term_stats(weighted).select(
        "term", (strength / n_texts * distinct_toxic.count()).alias("expected")
    )
    evidence = observed * log(try_divide(observed, expected)) - observed + expected
    predictive_terms = (
        toxic_stats.select("term", strength.alias("found"))
        .join(baseline.hint("merge"), "term")
        .where(
            (observed > expected * max(1, 0.5 / toxic_fraction))
            & (evidence >= _MIN_EVIDENCE)
        )
        .select("term", (evidence >= _STRONG_EVIDENCE).alias("is_sure"))
    )
    return tuple(
        column.to_numpy()
        for column in materialize(predictive_terms, "terms")
        .toArrow()
        .sort_by("term")
        .columns
    )


def _aggregate_term_stats(texts: DataFrame) -> DataFrame:
    """Compute each ``term``'s document frequency (``texts``) and the weighted sum of its ``strength``."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _TERM_COUNT_BATCH_BYTES):
            words = TokenizedTexts.of(chunk["text"], LETTERS_AND_DIGITS, lower=True)
            rows, hashes = _extract_terms(words)
            terms, columns = factorize(hashes)
            examples = _compute_term_strengths(words, rows, columns)
            strengths = np.bincount(
                examples.columns,
                examples.values * chunk["weight"].to_numpy()[examples.rows],
            ).astype(float)
            yield pa.record_batch(
                {
                    "term": terms,
                    "texts": np.bincount(examples.columns),
                    "strength": strengths,
                }
            )

    partial_stats = texts.mapInArrow(
        count_terms, "term bigint, texts bigint, strength double"
    )
    return (
        partial_stats.groupBy("term")
        .sum("texts", "strength")
        .toDF(*partial_stats.columns)
    )
