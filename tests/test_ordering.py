"""Compare the range-partitioned and salted operators with plain windows and joins on data skewed by one hot key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    lit,
    nullif,
    pmod,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from pickwise.operators import joins, ordering
from pickwise.operators.joins import join_summary
from pickwise.operators.matches import get_page_below
from pickwise.queries import predictions, predictions_sql, runs, runs_sql
from pickwise.session import repartition_by_row_count
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    served,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 > 0, 7).otherwise(col("id") % 50)
    return spark.range(6000).withColumns(
        {"key": key, "score": nullif(pmod(F.hash("id"), lit(9)), lit(0))}
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("largest_group", [None, 6000])
def test_rank_within_groups_matches_window_functions(skewed, keys, largest_group):
    order_by = [desc_nulls_last("score"), "id"]
    window = Window.partitionBy(*keys)
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    assert_same_rows(
        collect_tuples(
            ordering.rank_within_groups(skewed, order_by, keys, largest_group)
        ),
        collect_tuples(expected_df),
    )


def test_range_partition_splits_large_group_across_partitions(skewed):
    sizes = [
        size
        for _, size in collect_tuples(
            ordering.range_partition(skewed, "key", "id").groupBy("slice_no").count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < 6000 / 4


def test_only_last_batch_is_partial(spark):
    batches_df = ordering.assign_batches(spark.range(1003), 250, [desc("id")])
    summary_df = batches_df.groupBy("batch_no").agg(F.max("id"), count("*"))
    assert sorted(collect_tuples(summary_df)) == [
        (0, 1002, 250),
        (1, 752, 250),
        (2, 502, 250),
        (3, 252, 250),
        (4, 2, 3),
    ]


@pytest.mark.parametrize("broadcast_rows", [10, 1000])
def test_broadcast_and_salted_summary_joins_match_plain_join(skewed, broadcast_rows):
    summary_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    joined_df = join_summary(skewed, summary_df, ["key"], broadcast_rows)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(skewed.join(summary_df, "key"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_salting_hot_keys_preserves_join_result(
    spark, skewed, monkeypatch, how, key_type
):
    monkeypatch.setattr(joins, "HOT_ROWS", 39)
    monkeypatch.setattr(joins, "HOT_KEYS", 20)
    df = skewed.withColumn("key", nullif("key", lit(3)))
    lookup_df = spark.range(5, 40).select(
        col("id").cast(key_type).alias("key"), (col("id") * 2).alias("double")
    )
    assert_same_rows(
        collect_tuples(joins.join_skewed(df, lookup_df, ["key"], how)),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("is_counted", [False, True])
def test_skew_join_distributes_duplicate_rows_across_partitions(
    spark, monkeypatch, is_counted
):
    monkeypatch.setattr(joins, "HOT_ROWS", 100)
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        floor(col("id") / 10_000).alias("key")
    )
    counts_df = duplicates_df.groupBy("key").count() if is_counted else None
    joined_df = joins.join_skewed(
        duplicates_df,
        spark.range(10).toDF("key").hint("merge"),
        ["key"],
        sizes=counts_df,
    )
    sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 6400 and max(sizes) < 6400 / 3


def test_calibration_matches_sql_with_skewed_match_ids(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    monkeypatch.setattr(joins, "SALTS", 4)
    result_df = predictions.calibration_by_rank(spark, awkward_dir)
    assert_matches_sql(result_df, predictions_sql.CALIBRATION_BY_RANK, awkward_dir)


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.try_broadcast(spark.range(3)) is not None
    assert (
        joins.try_broadcast(spark.range(3).withColumn("text", repeat(lit("x"), 500)))
        is None
    )


def test_repartition_by_row_count_scales_beyond_default_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = [
        repartition_by_row_count(spark.range(n), 10).rdd.getNumPartitions()
        for n in (cores, 30 * cores + 1)
    ]
    assert partition_counts == [cores, 3 * cores + 1]


@pytest.mark.parametrize("step", [1, 2**17, 2**40])
def test_keyset_pagination_handles_dense_and_sparse_ids(spark, step):
    feed_df = make_df(
        spark,
        "match_feed",
        [served(i * step, version) for i in range(1, 30) for version in (0, 1)],
    )
    page_df = get_page_below(feed_df, cursor=20 * step, size=4).select(
        "place", "match_id"
    )
    assert sorted(collect_tuples(page_df)) == [
        (rank, (20 - rank) * step) for rank in range(1, 5)
    ]


def test_early_termination_matches_sql_when_sweep_exceeds_task_row_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "TASK_ROWS", 5)
    assert_matches_sql(
        runs.sweep_early_termination(spark, awkward_dir),
        runs_sql.EARLY_TERMINATIONS,
        awkward_dir,
    )
