"""Test that skew handling redistributes work without changing results, and plans stay efficient."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    java_method,
    lag,
    lit,
    spark_partition_id,
)

import tieout
from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_rows,
    settings,
    table,
)
from tieout.operators import amounts, causes, hot_keys, joins, summaries, variants
from tieout.operators.fingerprints import filter_to_differing_keys
from tieout.operators.ordering import with_position, with_previous, with_running_totals
from tieout.operators.rules import RULES
from tieout.plans.dataset import KEY, VALUES, exports, snapshots

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def lopsided(spark):
    """Return two DataFrames with matched and unmatched keys, hot on either, both or neither side."""
    row_counts = {
        "both": (9, 7),
        "left": (9, 1),
        "right": (2, 8),
        "only_left": (7, 0),
        None: (5, 6),
    }
    row_counts |= {"only_right": (0, 7), "plain": (1, 1), "single": (1, 0)}
    return [
        table(
            spark,
            [
                (key, i // 3)
                for key, counts in row_counts.items()
                for i in range(counts[side])
            ],
            f"key string, {value_col} int",
        ).repartition(2)
        for side, value_col in enumerate(["left_value", "right_value"])
    ]


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_native_join(lopsided, tiny_slices, how, null_safe):
    left, right = lopsided
    join_condition = (
        left.key.eqNullSafe(right.key) if null_safe else left.key == right.key
    )
    expected_df = left.join(right, join_condition, how)
    assert hot_keys.find_hot_keys(left, right, ["key"])
    assert_rows_equal(
        joins.balanced_join(left, right, ["key"], how, null_safe=null_safe),
        expected_df.select(coalesce(left.key, right.key), "left_value", "right_value"),
    )


def test_salted_semi_and_anti_joins_match_native_joins(lopsided, tiny_slices):
    left, right = lopsided
    assert_rows_equal(
        joins.semi_join(left, right, ["key"]), left.join(right, "key", "left_semi")
    )
    assert_rows_equal(
        joins.anti_join(left, right, ["key"]), left.join(right, "key", "left_anti")
    )


def test_hot_keys_beyond_broadcast_limit_are_still_joined(
    lopsided, tiny_slices, monkeypatch
):
    monkeypatch.setattr(hot_keys, "_MAX_HOT_KEYS", 2)
    left, right = lopsided
    assert_rows_equal(
        joins.balanced_join(left, right, ["key"], "full"),
        left.join(right, "key", "full"),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot_key):
    old_df = spark.range(300_000).selectExpr("id AS key", "-1 AS value")
    new_df = spark.range(300_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id AS value"
    )
    with settings(spark, NO_COALESCE_CONF):
        merged_df = tieout.outer_merge(old_df, new_df, ["key"], ["value"])
        partition_sizes = [
            size
            for _, size in collect_rows(merged_df.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


def test_ten_billion_pairs_are_counted_without_join_explosion(spark):
    size = 100_000
    old_df = spark.range(size).selectExpr("1 AS key", "id AS amount")
    new_df = spark.range(size).selectExpr("1 AS key", "2 * id AS amount")
    args = (old_df, new_df, ["key"], ["amount"])
    num_equal = size // 2
    num_changed = size**2 - num_equal
    assert_rows_equal(
        tieout.verdict(*args),
        [(size, size, size**2, num_equal, 0, 0, num_changed, False)],
    )
    assert_rows_equal(
        tieout.difference_counts(*args), [("amount", "Changed", num_changed, 1)]
    )
    assert_rows_equal(
        summaries.change_patterns(*args, "key"),
        [("-", num_equal, 1), ("C", num_changed, 1)],
    )
    assert_rows_equal(
        causes.change_causes(*args), [("amount", "number_change", num_changed)]
    )
    preview_df = tieout.preview_diff(*args, size=2).select("old_value", "new_value")
    assert_rows_equal(preview_df, [("0", "10"), ("0", "100")])
    largest_df = amounts.largest_changes(
        old_df, new_df, ["key"], "amount", "key", size=2
    )
    assert_rows_equal(
        largest_df.select("position", "delta"), [(1, 2 * size - 2), (2, 2 * size - 3)]
    )


def test_ten_billion_duplicate_pairs_are_compared_once(spark):
    size = 100_000
    old_df = spark.range(size).selectExpr("1 AS key", "'same words' AS text")
    new_df = spark.range(size).selectExpr(
        "1 AS key", "if(id < 2, 'Same', 'same words') AS text"
    )
    args = old_df, new_df, ["key"], ["text"]
    for report_df in (
        tieout.diff(*args),
        tieout.wide_diff(*args),
        tieout.changed_rows(*args),
        variants.normalized_diff(*args),
        variants.word_diff(old_df, new_df, ["key"], "text"),
    ):
        assert_rows_equal(
            report_df.groupBy(*report_df.columns).count().select("count"), [(2 * size,)]
        )


@pytest.mark.parametrize("size", [1, 7, 30, 200])
def test_many_to_many_preview_is_prefix_of_ordered_diff(spark, tiny_slices, size):
    old_df = spark.range(9).selectExpr(
        "1 AS key", "nullif(id % 4, 3) * 0.5 AS rate", "5 AS flat"
    )
    new_df = spark.range(12).selectExpr(
        "1 AS key", "nullif(id, 3) * 0.50 AS rate", "5 + id AS flat"
    )
    args = old_df, new_df, ["key"], ["flat", "rate"]
    expected_df = tieout.ordered_diff(*args).filter(col("position") <= size)
    assert_rows_equal(tieout.preview_diff(*args, size), expected_df)


def test_shuffle_recomputation_is_deterministic_regardless_of_row_order(spark):
    unseeded_random = java_method(lit("java.lang.Math"), lit("random"))
    old_df = spark.range(1).selectExpr("1 AS key", "-1 AS value")
    new_df = spark.range(60_000).selectExpr("1 AS key", "id AS value")
    with settings(spark, NO_COALESCE_CONF):
        report_df = tieout.diff(
            old_df, new_df.sortWithinPartitions(unseeded_random), ["key"], ["value"]
        )
        values_rdd = report_df.select("new_value").rdd
        first_half = spark.sparkContext.runJob(values_rdd, list, range(4))
        values_rdd.cleanShuffleDependencies(blocking=True)
        second_half = spark.sparkContext.runJob(values_rdd, list, range(4, 8))
    assert first_half and second_half
    assert sorted(int(value) for (value,) in first_half + second_half) == list(
        range(60_000)
    )


@pytest.mark.parametrize(
    "lefts, rights, is_hot, is_crowd",
    [
        (100, 1, False, False),
        (3000, 1, True, False),
        (50, 50, True, False),
        (200, 200, True, True),
    ],
)
def test_keys_are_flagged_only_when_skew_is_significant_for_table_size(
    spark, tiny_slices, lefts, rights, is_hot, is_crowd
):
    input_dfs = [
        spark.range(10_000).selectExpr(f"if(id < {n}, 0, id) AS key")
        for n in (lefts, rights)
    ]
    detected_keys = hot_keys.find_hot_keys(*input_dfs, ["key"])
    assert (bool(detected_keys), bool(detected_keys.crowded())) == (is_hot, is_crowd)


@pytest.mark.parametrize("sides", [snapshots, exports])
def test_edge_case_tables_have_high_fanout_and_regular_hot_keys(
    spark, awkward_folder, tiny_slices, sides
):
    detected_keys = hot_keys.find_hot_keys(*sides(spark, str(awkward_folder)), KEY)
    assert (
        0
        < detected_keys.crowded().census.num_rows
        < detected_keys.census.drop_null().num_rows
    )


def test_join_sorts_by_highest_cardinality_key_first(spark):
    df = spark.range(100_000).selectExpr("id % 3 AS account", "id AS ref", "1 AS value")
    plan = physical_plan(tieout.diff(df, df, ["account", "ref"], ["value"]))
    assert "SortMergeJoin [ref" in plan


def test_heavily_duplicated_row_is_exploded_across_blocks(spark):
    old_df = spark.range(10).selectExpr("1 AS key", "'a' AS value")
    new_df = spark.range(150_000).selectExpr(
        "1 AS key", "if(id < 4, 'a', 'b') AS value"
    )
    report_df = variants.one_to_one_diff(old_df, new_df, ["key"], ["value"])
    ranges_df = report_df.groupBy("type").agg(
        F.min("occurrence"), F.max("occurrence"), count("*")
    )
    assert_rows_equal(ranges_df, [("Changed", 1, 6, 6), ("New", 7, 149_996, 149_990)])


def test_skew_aware_windows_match_native_windows(spark, any_slicing):
    df = spark.range(200).selectExpr(
        "nullif(if(id < 150, id % 3, id), 0) AS key", "hash(id) AS at"
    )
    window = Window.partitionBy("key").orderBy("at")
    assert_rows_equal(
        with_running_totals(df, ["key"], [col("at")], {"sum": col("at") % 7}),
        df.withColumn("sum", F.sum(col("at") % 7).over(window)),
    )
    assert_rows_equal(
        with_previous(df, ["key"], "at", "before"),
        df.withColumn("before", lag("at").over(window)),
    )


def test_positions_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_position(spark.range(1000), [-col("id")])
        assert numbered_df.select(spark_partition_id()).distinct().count() > 1
        assert collect_rows(numbered_df) == [
            (1000 - position, position) for position in range(1, 1001)
        ]


@pytest.mark.parametrize("rule", RULES)
def test_every_rule_uses_one_join_and_prunes_unused_columns(spark, data_dir, rule):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        report_df = tieout.diff(
            *snapshots(spark, str(data_dir / "sf0.001")), KEY, VALUES, rule=rule
        )
        plan = physical_plan(report_df)
    assert plan.count("Join") == 1
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange") <= 2
    assert "note" not in plan


def test_bucketed_tables_are_compared_without_a_shuffle(spark, tmp_path):
    df = spark.range(100).selectExpr("id AS key", "id AS value")
    df.write.bucketBy(4, "key").saveAsTable("bucketed", path=str(tmp_path / "bucketed"))
    try:
        bucketed_df = spark.table("bucketed")
        assert "Exchange" not in physical_plan(
            tieout.diff(bucketed_df, bucketed_df, ["key"], ["value"])
        )
    finally:
        spark.sql("DROP TABLE bucketed")


def test_stale_hot_key_sample_does_not_drop_rows(lopsided, tiny_slices):
    old_df, new_df = (df.toDF("key", "value") for df in lopsided)
    stale_hot_keys = hot_keys.find_hot_keys(old_df, new_df, ["key"])
    filtered_dfs = old_df.filter("key <> 'left'"), new_df.filter(
        "key NOT IN ('right', 'both')"
    )
    expected_df = tieout.diff(
        *filtered_dfs, ["key"], ["value"], hot_keys=tieout.NO_HOT_KEYS
    )
    assert_rows_equal(
        tieout.diff(*filtered_dfs, ["key"], ["value"], hot_keys=stale_hot_keys),
        expected_df,
    )


def test_negative_zero_is_formatted_consistently_for_high_fanout_key(
    spark, any_slicing
):
    old_df = spark.range(12).selectExpr("1 AS key", "(id - 8.5D) * 0D AS rate")
    new_df = spark.range(10).selectExpr("1 AS key", "1.0D AS rate")
    value_counts_df = (
        tieout.diff(old_df, new_df, ["key"], ["rate"]).groupBy("old_value").count()
    )
    assert_rows_equal(value_counts_df, [("-0.0", 90), ("0.0", 30)])
    transitions_df = summaries.transitions(old_df, new_df, ["key"], "rate")
    assert_rows_equal(
        transitions_df, [("-0.0", "1.0", 90, 1.0), ("0.0", "1.0", 30, 1.0)]
    )
    preview_df = (
        tieout.preview_diff(old_df, new_df, ["key"], ["rate"], 100)
        .groupBy("old_value")
        .count()
    )
    assert_rows_equal(preview_df, [("-0.0", 90), ("0.0", 10)])


def test_signed_zeros_do_not_displace_changes_in_many_to_many_preview(
    spark, tiny_slices
):
    old_df = spark.range(9).selectExpr(
        "1 AS key", "if(id < 2, (id - 0.5D) * 0D, id) AS rate"
    )
    new_df = spark.range(9).selectExpr("1 AS key", "0D AS rate")
    preview_df = tieout.preview_diff(old_df, new_df, ["key"], ["rate"], 1)
    assert_rows_equal(preview_df, [(1, "Changed", "1", "rate", "2.0", "0.0")])


def test_wide_table_change_patterns_are_counted_without_exploding_duplicates(spark):
    size = 100_000
    value_cols = [f"v{i}" for i in range(40)]
    old_df = spark.range(size).selectExpr(
        "1 AS key", *[f"0 AS {name}" for name in value_cols]
    )
    new_df = spark.range(size).selectExpr(
        "1 AS key", *[f"sign(id % 4) AS {name}" for name in value_cols]
    )
    expected = [("-" * 40, size**2 // 4, 1), ("C" * 40, 3 * size**2 // 4, 1)]
    assert_rows_equal(
        summaries.change_patterns(old_df, new_df, ["key"], value_cols, "key"), expected
    )


def test_checksum_filter_keeps_only_differing_keys_when_many_differ(spark):
    old_df = spark.range(900_000).selectExpr("id AS key", "0 AS value")
    new_df = spark.range(900_000).selectExpr("id AS key", "int(id % 3 = 0) AS value")
    filtered_dfs = filter_to_differing_keys(old_df, new_df, ["key"], ["value"])
    assert [df.count() for df in filtered_dfs] == [300_000] * 2
