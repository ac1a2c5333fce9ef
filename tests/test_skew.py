"""Tests that skew handling distributes hot keys across tasks without changing results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starspan.operators import windows
from starspan.operators.numbering import (
    KeysInUse,
    exact_percentiles,
    top_and_bottom_percent,
    assign_surrogate_keys,
    with_rank,
    with_row_numbers,
)
from starspan.operators.screening import get_rejected_rows
from starspan.operators.skew import NO_HOT_KEYS, HotKeys, lookup
from starspan.operators.star import flag_current
from starspan.operators.timespan import TimespanSpec, build_spans
from starspan.operators.windows import SlicedWindow
from starspan.sources.tables import create_literal_df
from tests.support import assert_rows, get_final_plan, sum_shuffle_metric


@pytest.fixture
def like_a_cluster(spark):
    """Return a session with auto-broadcast and partition coalescing off to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def create_skewed_df(spark):
    """Create 240,000 rows, a third of which have key 0."""
    range_df = spark.range(0, 240_000, numPartitions=96)
    return range_df.selectExpr("if(id % 3 = 0, 0, id div 5) AS key", "id")


def largest_task_share(df) -> float:
    """Return the largest partition's share of rows. Hashing stops Spark from pruning any step."""
    hashed_df = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    tasks = (
        hashed_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("content"))
        .collect()
    )
    row_counts = [task.rows for task in tasks]
    return max(row_counts) / sum(row_counts)


def test_detects_only_skewed_keys_as_hot(spark):
    df = create_skewed_df(spark)
    assert_rows(
        df.where(HotKeys.of(df, "key").hold_row()).select("key").distinct(), [(0,)]
    )
    assert not HotKeys.of(df, "id")


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_hot_key_threshold_is_relative_to_rows_per_task(spark, like_a_cluster, kind):
    key_expr = f"{kind}(CASE id % 50 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END) AS key"
    assert not HotKeys.of(spark.range(400_000).selectExpr(key_expr), "key")
    df = like_a_cluster.range(400_000).selectExpr(key_expr)
    hot_df = df.where(HotKeys.of(df, "key").hold_row())
    assert_rows(hot_df.selectExpr("int(key)").distinct(), [(0,), (None,)])


@pytest.mark.parametrize(
    "content", ["id", "key"], ids=["differing rows", "exact copies"]
)
def test_lookup_distributes_hot_key_across_tasks(like_a_cluster, content):
    df = create_skewed_df(like_a_cluster).select("key", F.col(content).alias("content"))
    lookup_df = like_a_cluster.range(50_000).selectExpr(
        "id AS key", "id * 2 AS doubled"
    )
    assert largest_task_share(df.join(lookup_df, "key")) > 0.33
    assert (
        largest_task_share(lookup(df, lookup_df, ["key"], hot=HotKeys.of(df, "key")))
        < 0.06
    )


def test_aqe_skew_join_applies_to_lookup_against_aggregate(like_a_cluster):
    like_a_cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    like_a_cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    df = create_skewed_df(like_a_cluster)
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(
        df.join(counts_df, "key").agg(F.max("id"), F.max("count"))
    )
    assert "skew=true" in get_final_plan(
        lookup(df, counts_df, ["key"]).agg(F.max("id"), F.max("count"))
    )


def test_build_spans_distributes_hot_entity_across_tasks(like_a_cluster):
    source_df = create_skewed_df(like_a_cluster).selectExpr(
        "key",
        "1 AS state",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 2 MINUTES AS began",
    )
    assert (
        largest_task_share(
            build_spans(source_df, TimespanSpec(("key",), "state", "began"))
        )
        < 0.06
    )


@pytest.mark.usefixtures("eager_splitting")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    keys = [1] * 30 + [None] * 20 + [2, 3, 4]
    df = create_literal_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = create_literal_df(
        spark, [(1, 2), (1, 5), (2, 0), (None, 0), (9, 0)], "key int, m int"
    )
    condition = F.col("m") < F.col("n")
    plain_df = df.join(
        lookup_df.toDF("other", "m"), (F.col("key") == F.col("other")) & condition, how
    )
    salted_df = lookup(
        df, lookup_df, ["key"], how, where=condition, hot=HotKeys.of(df, "key")
    )
    assert_rows(salted_df, plain_df.drop("other"))


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="differ in type"):
        lookup(spark.range(1), create_literal_df(spark, [(0,)], "id int"), ["id"])


@pytest.mark.parametrize(
    "slices", [None, "at div 10", "at", "if(key = 1, at div 25, NULL)"]
)
def test_sliced_window_matches_plain_window(spark, slices):
    rng = Random(0)
    data = [
        (rng.choice((1, 1, 2, 3)), rng.randrange(100), n, rng.choice((None, "a", "b")))
        for n in range(300)
    ]
    df = create_literal_df(spark, data, "key int, at int, n int, label string")
    sliced_window = SlicedWindow(
        ["key"], ["at", "n"], F.expr(slices) if slices else None
    )
    plain_window = Window.partitionBy("key").orderBy("at", "n")

    lead_df = sliced_window.with_next(df, {"next_at": "at", "next_label": "label"})
    expected_exprs = {
        "next_at": F.lead("at"),
        "next_label": F.lead("label"),
        "total": F.sum("n"),
    }
    assert_rows(
        sliced_window.with_running_sum(lead_df, "total", "n"),
        df.withColumns(
            {name: expr.over(plain_window) for name, expr in expected_exprs.items()}
        ),
    )


def test_row_numbers_are_consecutive_across_range_partitions(like_a_cluster):
    df = like_a_cluster.range(1_000).repartition(7)
    numbered_df = with_row_numbers(df, "number", [F.desc("id")], after=40)
    assert largest_task_share(numbered_df) < 0.1
    assert_rows(numbered_df, [(n, 1_040 - n) for n in range(1_000)])


def test_surrogate_keys_continue_from_target_max_and_skip_unknown_member(spark):
    df = create_literal_df(
        spark, [(None, "c"), (2, "a"), (None, "b")], "key bigint, name string"
    )
    for max_key, next_key in ((7, 8), (-1, 1)):
        target_df = create_literal_df(spark, [(max_key,)], "key bigint")
        keyed_df = assign_surrogate_keys(
            df, "key", ["name"], KeysInUse.of(target_df, "key")
        )
        assert_rows(keyed_df, [(2, "a"), (next_key, "b"), (next_key + 1, "c")])


@pytest.mark.parametrize(("total", "size"), [(0, 0), (1, 1), (100, 49), (101, 50)])
def test_top_and_bottom_percent_rounds_row_count_up(spark, total, size):
    top_df, bottom_df = top_and_bottom_percent(spark.range(total), ["id"], 49)
    assert_rows(top_df, [(n,) for n in range(size)])
    assert_rows(bottom_df, [(n,) for n in range(total - size, total)])


def test_ties_share_a_rank(spark):
    df = create_literal_df(spark, [(5,), (9,), (5,), (0,)], "n bigint")
    assert_rows(with_rank(df, "rank", "n"), [(9, 1), (5, 2), (5, 2), (0, 4)])


def test_exact_percentiles_do_not_interpolate(spark):
    data = [(1, 10, 5), (1, 70_000, 4), (1, 9_000_000, 1), (2, 3, 1)]
    frequencies_df = create_literal_df(spark, data, "key int, value bigint, n bigint")
    percentiles = {"p50": 50, "p51": 51, "p90": 90, "p91": 91}
    assert_rows(
        exact_percentiles(frequencies_df, ["key"], "value", "n", percentiles),
        [(1, 10, 70_000, 70_000, 9_000_000), (2, 3, 3, 3, 3)],
    )


@pytest.mark.parametrize("few_slices", [True, False])
def test_flag_current_deduplicates_and_flags_in_one_shuffle(
    like_a_cluster, monkeypatch, few_slices
):
    monkeypatch.setattr(windows, "_MOST_SLICES_BROADCAST", 100 if few_slices else 1)
    df = like_a_cluster.range(900).selectExpr(
        "id % 3 AS key",
        "int(id % 7) - 1 AS start_date_key",
        "int(id % 5) AS start_time_key",
        "-1 AS end_date_key",
        "-1 AS end_time_key",
        "id % 2 AS state",
    )
    flagged_df = flag_current(
        df, ["key"], "state", HotKeys("key", ((0, 4),)), distinct=True
    )
    assert_rows(flagged_df, flag_current(df.distinct(), ["key"], "state"))
    assert ("BroadcastExchange" in get_final_plan(flagged_df)) == few_slices
    assert (
        get_final_plan(flag_current(df, ["key"], "state", distinct=True)).count(
            "Exchange"
        )
        == 1
    )


def test_lookup_shuffle_overhead_is_bounded(like_a_cluster):
    like_a_cluster.conf.set("spark.sql.adaptive.enabled", False)
    df, lookup_df = (
        like_a_cluster.range(50_000).selectExpr(f"id * {n} AS key") for n in (2, 3)
    )
    baseline_bytes = sum_shuffle_metric(
        df.join(lookup_df, "key", "anti"), "shuffleBytesWritten"
    )
    assert (
        sum_shuffle_metric(
            lookup(df, lookup_df, ["key"], "anti"), "shuffleBytesWritten"
        )
        < 1.9 * baseline_bytes
    )


def test_conflict_detection_shuffles_text_only_for_conflicting_rows(like_a_cluster):
    like_a_cluster.conf.set("spark.sql.adaptive.enabled", False)
    df = like_a_cluster.range(10_000).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE id END AS key",
        "id div 5000 AS loaded_at",
        "sha2(string(id), 512) AS text",
    )
    rejected_df = get_rejected_rows(df, ["key"], {"low": F.col("key") < 4}, NO_HOT_KEYS)
    assert sum_shuffle_metric(rejected_df, "shuffleBytesWritten") < 10_000 * 64
    expected = [
        (None, "null_key"),
        (2, "conflicting_rows"),
        (2, "conflicting_rows"),
        (3, "low"),
    ]
    assert_rows(rejected_df.select("key", "reason"), expected)
