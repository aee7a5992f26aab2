"""An interpretable quality classifier built from a few weighted rules over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from pickwise.llm.labels import mean_labels, sample_labelled_texts
from pickwise.llm.rules import RuleEnsemble, fit_rules
from pickwise.llm.text_statistics import STATISTICS, text_statistics

# Minimum score to keep a document. Set low because dropping good text costs more than keeping some low-quality text.
MIN_QUALITY = 0.3


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on the ``docs`` that have a ``label`` (1 = good) in ``labels``, joined on ``doc_id``.

    Training uses the statistics of at most ``max_examples`` documents, sampled by id hash so the result is independent
    of partitioning. Null ids and labels are ignored, duplicate documents count once, and conflicting labels are
    averaged. With no training examples, the model scores every text 0.5.
    """
    examples = (
        sample_labelled_texts(docs, mean_labels(docs, labels), max_examples)
        .select("doc_id", "label", text_statistics(col("text")).alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .distinct()
        .orderBy(xxhash64("doc_id", *STATISTICS), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, examples["label"].to_numpy(), penalty=penalty)


def with_quality(
    docs: DataFrame, rules: RuleEnsemble, column: str = "quality"
) -> DataFrame:
    """Set ``column`` to the probability that the full ``text`` is good, preserving other columns. Does not shuffle.

    Each row is scored from its text alone, including duplicate rows and rows with null ids. Null text is scored as an
    empty string. Empty input returns no rows.
    """
    docs_with_stats = docs.withColumn(column, text_statistics(col("text")))
    return docs_with_stats.withColumn(column, rules.probability(col(column)))
