"""Test skew handling, predicate pushdown, pruning, and the absence of single-partition shuffles."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airstate import schemas
from airstate.operators import flights, skew, timelines, tracks
from airstate.operators.staging import current_states, stage_states
from airstate.operators.timelines import Timelines
from airstate.sources import inputs
from airstate.sources.store import Store
from tests.support import (
    DAY,
    QUERIES,
    assert_rows_equal,
    make_df,
    get_executed_plan,
    make_state,
    collect_tuples,
)


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def largest_share(df) -> float:
    partition_sizes = Counter(collect_tuples(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(shuffling, hot_key):
    key = F.when(F.col("id") % 10 > 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = shuffling.range(5_000).withColumn("key", key)
    lookup_df = shuffling.range(3_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    unsalted_df = skewed_df.join(lookup_df, "key", "left")
    salted_df = skew.salted_join(
        skewed_df, lookup_df, ["key"], "left", rows_per_shard=50
    )
    assert_rows_equal(salted_df, unsalted_df)
    assert largest_share(unsalted_df) > 0.9 and largest_share(salted_df) < 0.25


def test_anti_join_splits_partition_skewed_by_duplicate_track_points(shuffling):
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    shuffling.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    time = (
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("time_position")
    )
    states = shuffling.range(0, 20_000, 1, 8).select(
        "id", time, F.lit("a").alias("icao24")
    )
    points = tracks.with_track_id(states)
    new_points = tracks.new_track_points(
        points, points.filter("time_position >= 10000")
    )
    assert len(new_points.collect()) == 19_000 and "skew=true" in get_executed_plan(
        new_points
    )


def test_keys_are_broadcast_only_within_row_limit(shuffling):
    df = shuffling.range(100)
    keys = shuffling.range(10)
    for limit, is_small in ((10, True), (9, False)):
        joined = df.join(skew.broadcast_if_small(keys, limit), "id")
        assert (
            "Broadcast" in get_executed_plan(joined)
        ) == is_small and joined.count() == 10
        assert skew.prefilter_by_keys(df, keys, limit).count() == (
            10 if is_small else 100
        )


def test_row_numbering_splits_hot_key_including_duplicate_rows(shuffling, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 100)
    rows = [make_state(t=t, lon=t / 100, callsign="") for t in range(600)]
    rows += [make_state(t=300, lon=3.0, callsign="")] * 900 + [
        make_state(callsign="A"),
        make_state(callsign="B"),
    ]
    random.Random(0).shuffle(rows)
    numbered = tracks.track_path(
        make_df(shuffling, rows, schemas.TRACKS).repartition(8)
    )
    hot_key_longitudes = sorted(
        row["longitude"] for row in rows if row["callsign"] == ""
    )
    expected = [
        ("", point_no, lon, 0.0)
        for point_no, lon in enumerate(hot_key_longitudes, start=1)
    ]
    assert_rows_equal(numbered, [*expected, ("A", 1, 0.0, 0.0), ("B", 1, 0.0, 0.0)])
    assert largest_share(numbered) < 0.5


def test_path_chunking_is_opt_in(spark, monkeypatch):
    rows = [make_state(t=t, lon=float(t)) for t in range(5)] + [make_state(callsign="")]
    numbered = tracks.track_path(make_df(spark, rows, schemas.TRACKS))
    path = [[float(t), 0.0] for t in range(5)]
    assert_rows_equal(
        tracks.path_parts(numbered, 3), [("TST1", 1, path[:3]), ("TST1", 2, path[3:])]
    )
    assert_rows_equal(tracks.path_lists(numbered, 3), [("TST1", path)])
    monkeypatch.setattr(tracks, "MAX_PATH_POINTS", 4)
    with pytest.raises(Exception, match="TST1 is too long for one list"):
        tracks.path_lists(numbered, 3).collect()


def test_path_over_500k_points_is_collected_into_one_array(spark):
    numbered = spark.range(1, 500_002).selectExpr(
        "'LONG' AS callsign",
        "id AS point_no",
        "id / 1e4 AS longitude",
        "0d AS latitude",
    )
    actual = tracks.path_lists(numbered).selectExpr(
        "size(path)", "path = sort_array(path)"
    )
    assert_rows_equal(actual, [(500_001, True)])


def test_existing_keys_are_shuffled_once_and_hot_keys_skip_shuffle(
    shuffling, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 200)
    existing_df = shuffling.range(3_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS track_id"
    )
    points = shuffling.createDataFrame(
        zip(["hot", "1", "3", "3", None]), "track_id string"
    )
    new_points = tracks.new_track_points(points, existing_df)
    assert get_executed_plan(new_points).count("Exchange") == 2
    assert skew.sample_hot_keys(existing_df, "track_id") == ["hot"]
    assert_rows_equal(new_points, [("3",), ("3",)])


def test_track_file_count_is_bounded_by_range_partitioning(shuffling, tmp_path):
    rows = [
        make_state(str(n), n % 4 * DAY, callsign=f"C{n % 97}") for n in range(2_000)
    ]
    table = Store(shuffling, str(tmp_path)).tracks
    table.append(
        tracks.with_track_id(make_df(shuffling, rows, schemas.TRACKS)).repartition(8),
        "test",
    )
    assert len(table.read().inputFiles()) < 8 + 4 and table.read().count() == 2_000


@pytest.mark.parametrize("hot_rows, checkpoints", [(0, 0), (500, 1)])
def test_only_disproportionately_large_keys_are_hot(
    shuffling, monkeypatch, hot_rows, checkpoints
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 10)
    materialized = []
    monkeypatch.setattr(
        timelines, "materialize", lambda df: materialized.append(df) or df
    )
    rows = [make_state(str(n % 20), n) for n in range(1_000)] + [
        make_state("hot", n) for n in range(hot_rows)
    ]
    assert flights.flight_legs(make_df(shuffling, rows)).count() == 20 + checkpoints
    assert len(materialized) == checkpoints


@pytest.mark.parametrize("max_listed", [1, 2], ids=["joined", "listed"])
def test_splits_hot_keys_regardless_of_hot_key_count(
    shuffling, monkeypatch, max_listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    df = shuffling.createDataFrame(zip("aaabbbccd"), ["key"])
    regular_df, hot_df = skew.split_hot_keys(df, "key", max_rows=2)
    assert_rows_equal(regular_df, zip("ccd"))
    assert_rows_equal(hot_df, zip("aaabbb"))
    assert skew.split_hot_keys(df, "key", max_rows=3) == (df, None)


@pytest.mark.parametrize("max_rows", [5, 100], ids=["hot", "ordinary"])
def test_lag_lead_and_runs_span_empty_and_single_point_blocks(shuffling, max_rows):
    times = [
        -1,
        0,
        5,
        DAY - 1,
        DAY,
        4 * DAY,
        9 * DAY,
        9 * DAY + 1,
        9 * DAY + 2,
        12 * DAY,
    ]
    duplicates_to_drop = [("k", 5, None), ("k", 5, "z"), ("k", DAY, "b")]
    rows = [*zip("k" * 10, times, "abbbbbbcdd"), *duplicates_to_drop, ("other", 1, "b")]
    rows = shuffling.createDataFrame(rows, ["key", "t", "label"])
    points = (
        Timelines.of(rows, "key", "t", max_rows)
        .with_previous("label")
        .with_run_start(F.col("previous.label") == F.col("label"))
        .reversed()
        .carry(after=F.col("t"), next_c=F.when(F.col("label") == "c", F.col("t")))
        .points()
    )
    run_starts = [-1, *[0] * 6, 9 * DAY + 1, 9 * DAY + 2, 9 * DAY + 2]
    next_c = [9 * DAY + 1] * 7 + [None] * 3
    expected = zip(times, [None, *times], [*times[1:], None], run_starts, next_c)
    actual = points.selectExpr(
        "t", "previous.t AS before", "after", "start_time", "next_c"
    )
    assert_rows_equal(actual, [*expected, (1, None, None, 1, None)])


def test_hot_key_timeline_is_distributed_across_partitions(shuffling):
    df = shuffling.range(0, 20 * DAY, 600).withColumn("key", F.lit("hot"))
    points = Timelines.of(df, "key", "id", max_rows=100).with_previous().points()
    assert largest_share(points.filter("previous IS NOT NULL")) < 0.25


@pytest.mark.parametrize("name", ["alert_episodes", "flight_legs", "simplify_tracks"])
def test_unskewed_input_is_shuffled_and_sorted_once(shuffling, data_dir, name):
    plan = get_executed_plan(QUERIES[name](shuffling, data_dir))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_top_k_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    plan = get_executed_plan(skew.top_k_per_key(df, ["key"], ["id"], 20, "rank"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "active_alerts",
        "alert_episodes",
        "alert_track_context",
        "answer_overview_requests",
        "callsign_history",
        "close_encounters",
        "decode_states",
        "flag_latest",
        "flight_legs",
        "hourly_altitude_profile",
        "latest_state_per_aircraft",
        "new_track_points",
        "position_as_of_request",
        "resample_tracks",
        "sample_map_points",
        "track_summary",
    ],
)
def test_plan_has_no_cross_join_global_window_or_python_udf(shuffling, data_dir, name):
    plan = get_executed_plan(QUERIES[name](shuffling, data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_decoding_parses_each_body_once_and_does_not_shuffle(spark, data_dir):
    plan = get_executed_plan(
        QUERIES["decode_states"](spark, data_dir).filter("latitude > 0")
    )
    assert plan.count("parseJson(concat") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("name", ["track_lookup", "track_panel"])
def test_callsign_filter_is_pushed_down_to_scan(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert plan.count("EqualTo(callsign,QZX101)") == plan.count("FileScan") > 0
    assert "track_id" not in plan


def test_current_states_prunes_staging_to_latest_partition(spark, store, data_dir):
    store.staging.replace(stage_states(inputs.CURATED.read(spark, data_dir)))
    plan = get_executed_plan(current_states(store.staging.read()))
    assert re.search(r"PartitionFilters: \[[^\]]*is_latest", plan)
