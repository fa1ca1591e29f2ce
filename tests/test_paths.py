"""Test track simplification and despiking against single-path reference implementations."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstate.functions import kernels
from airstate.operators import paths
from airstate.sources import inputs
from tests.support import (
    assert_rows_equal,
    make_df,
    great_circle_km,
    make_state,
    collect_tuples,
)


def build_paths(rows: list[dict]) -> dict[str, list[tuple]]:
    positions = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row["icao24"] is not None and row["time_position"] is not None:
            positions[row["icao24"]][row["time_position"]].append(
                (row["longitude"], row["latitude"])
            )
    return {
        icao24: [(t, *min(by_time[t])) for t in sorted(by_time)]
        for icao24, by_time in positions.items()
    }


def simplified(path: list[tuple], tolerance: float = 0.05) -> list[tuple]:
    if len(path) < 3:
        return path
    start = complex(*path[0][1:])
    end = complex(*path[-1][1:])

    def distance_to_segment(fix):
        point = complex(*fix[1:])
        fraction = ((point - start) / (end - start)).real if end != start else 0
        return round(abs(point - start - min(max(fraction, 0), 1) * (end - start)), 11)

    farthest = max(
        range(1, len(path) - 1), key=lambda index: distance_to_segment(path[index])
    )
    if distance_to_segment(path[farthest]) <= tolerance:
        return [path[0], path[-1]]
    return simplified(path[: farthest + 1], tolerance)[:-1] + simplified(
        path[farthest:], tolerance
    )


def despiked(path: list[tuple]) -> list[tuple]:
    flagged_fixes = [(*path[0], True)]
    last_accepted = path[0]
    for fix in path[1:]:
        accepted = great_circle_km(*last_accepted[1:], *fix[1:]) * 3600 <= 1500 * (
            fix[0] - last_accepted[0]
        )
        flagged_fixes.append((*fix, accepted))
        last_accepted = fix if accepted else last_accepted
    return flagged_fixes


def apply_path_rule(rule, rows: list[dict]) -> list[tuple]:
    return [
        (icao24, *fix)
        for icao24, path in build_paths(rows).items()
        for fix in rule(path)
    ]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "name, rule", [("simplify_tracks", simplified), ("despike_tracks", despiked)]
)
def test_query_matches_reference_implementation(request, results, tables, name, rule):
    input_dir = request.getfixturevalue(tables)
    rows = pq.read_table(inputs.CURATED.path(input_dir)).to_pylist()
    assert_rows_equal(
        collect_tuples(results.table(name, input_dir)), apply_path_rule(rule, rows)
    )


def test_chunked_simplification_matches_reference(spark):
    rng = random.Random(1)
    rows = [
        make_state("wavy", t, t / 50, math.sin(t / 30) + rng.gauss(0, 0.03))
        for t in range(300)
    ]
    rows += [make_state("straight", t, t / 10, t / 20) for t in range(200)]
    rows += [make_state("parked", t, 1.0, 1.0 if t != 77 else 1.2) for t in range(200)]
    rows += [make_state("short", t, t, t % 2) for t in range(5)] + [
        make_state("single")
    ] * 200
    rows = [
        row | {name: float(row[name]) for name in ("longitude", "latitude")}
        for row in rows
    ]
    assert_rows_equal(
        paths.simplify_tracks(make_df(spark, rows), max_fixes=90),
        apply_path_rule(simplified, rows),
    )


def test_chunked_despiking_matches_reference(spark):
    rng = random.Random(2)
    rows = [
        make_state("noisy", t * 7, t / 100, rng.choice([0.0, 0.0, 0.4]))
        for t in range(150)
    ]
    # An outlier as the first fix causes valid fixes to be rejected for several entire chunks.
    rows += [make_state("misled", t * 10, 0.0, 0.0 if t else 1.2) for t in range(120)]
    rows += [make_state("short", t * 600, 179.9 * (-1) ** t, 0.0) for t in range(4)]
    assert_rows_equal(
        paths.despike_tracks(make_df(spark, rows), max_fixes=100),
        apply_path_rule(despiked, rows),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 200), min_size=1, max_size=5),
    st.integers(),
    st.floats(0.001, 5),
)
def test_kernels_process_batched_paths_independently(lengths, seed, stddev):
    rng = random.Random(seed)
    batch = [
        [(t * 60, rng.gauss(0, stddev), rng.gauss(0, stddev)) for t in range(length)]
        for length in lengths
    ]
    offsets = np.array([0, *accumulate(lengths)])
    fixes = [fix for path in batch for fix in path]
    seconds, longitude, latitude = map(np.array, zip(*fixes))

    keep_mask = kernels.douglas_peucker(offsets, longitude, latitude, 0.05)
    assert [fix for fix, keep in zip(fixes, keep_mask) if keep] == sum(
        map(simplified, batch), []
    )
    accepted = kernels.find_reachable_fixes(offsets, seconds, longitude, latitude, 1500)
    assert accepted.tolist() == [fix[-1] for path in batch for fix in despiked(path)]
