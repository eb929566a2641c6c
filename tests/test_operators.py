"""Test the generic operators against brute-force results across a wide range of slice sizes."""

from datetime import timedelta
from itertools import combinations, groupby
from math import ceil
from random import Random
from statistics import correlation, fmean

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import time_at, create_df
from tickloom.functions.times import (
    EPOCH,
    MINUTE,
    from_epoch_micros,
    micros,
    parse_duration,
)
from tickloom.operators.asof import asof_join
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import (
    find_correlated_pairs,
    find_correlation_edges,
    pack_series,
    replicate_series_to_tiles,
)
from tickloom.operators.lookup import lookup_join
from tickloom.operators.neighbours import with_neighbours
from tickloom.operators.ordering import Ordering, TimeSlices
from tickloom.operators.ranking import VALUES_PER_SLICE, exact_percentiles
from tickloom.operators.running import Running, WindowFrame, with_running_aggregates
from tickloom.operators.runs import find_runs
from tickloom.operators.skew import Skew
from tickloom.operators.trailing import compute_trailing_stats

SCHEMA = "key string, time timestamp_ntz, x double"


def random_series(
    seed: int, values=(1.0, 1.0, 1.0, 2.0, 5.0)
) -> dict[str, list[tuple]]:
    """Generate dense, sparse and single-row series of (time, value), each sorted by time."""
    rng = Random(seed)
    return {
        key: [
            (time_at(minute), rng.choice(values))
            for minute in sorted(rng.sample(range(300), size))
        ]
        for key, size in {"dense": 220, "sparse": 12, "single": 1}.items()
    }


def series_to_df(spark, series):
    return create_df(
        spark, [(key, *row) for key, rows in series.items() for row in rows], SCHEMA
    )


@pytest.fixture(params=["whole", "1m", "3m", "23m", "1w", "1h with cuts"])
def slices(spark, request):
    width, _, with_cuts = request.param.partition(" ")
    cuts = [
        (micros(time_at(minute) - EPOCH),)
        for minute in (3, 4, 4.5, 5, 21, 60, 61, 200, 299)
    ]
    cuts_df = create_df(spark, cuts, "cut bigint") if with_cuts else None
    return None if width == "whole" else TimeSlices(parse_duration(width), cuts_df)


@pytest.fixture
def ordering(spark, slices):
    return Ordering.by_time(["key"], "time", slices)


def test_hot_key_detection_requires_high_share_and_row_count(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 7 THEN NULL ELSE string(id % 1000) END"
    df = spark.range(300_000).selectExpr("id", f"{key_expr} AS key")
    assert Skew.of(df, from_epoch_micros("id"), "key").busy_keys == ["hot"]
    assert (
        Skew.of(df.filter("id < 3000"), from_epoch_micros("id"), "key").busy_keys == []
    )


def test_skew_splits_bursts_but_not_duplicate_or_uniform_timestamps(spark):
    def build_df_and_slices(every_third_row_expr: str):
        micros_expr = f"if(id % 3 = 0, {every_third_row_expr}, id * 6000000)"
        df = spark.range(300_000).select(from_epoch_micros(micros_expr).alias("time"))
        return df, Skew.of(df, F.col("time")).slices

    df, slices = build_df_and_slices("id")
    sliced_df = Ordering.by_time([], "time", slices).sliced(df)
    assert (
        sliced_df.groupBy("slice_no").count().agg(F.max("count")).first()[0] <= 20_000
    )
    assert (
        build_df_and_slices("0")[1].cuts
        is build_df_and_slices("id * 6000000")[1].cuts
        is None
    )
    assert Skew.of(df.limit(1000), F.col("time")).slices is None


def test_running_aggregates(spark, ordering):
    series = random_series(1, values=[float(n) for n in range(500)])
    result_df = with_running_aggregates(
        series_to_df(spark, series),
        ordering,
        total=Running.sum("x"),
        before=Running.max("x", WindowFrame.BEFORE),
        after=Running.min("x", WindowFrame.AFTER),
    )
    expected = []
    for key, rows in series.items():
        xs = [x for _, x in rows]
        for i, (time, _) in enumerate(rows):
            aggregates = (
                sum(xs[: i + 1]),
                max(xs[:i], default=None),
                min(xs[i + 1 :], default=None),
            )
            expected.append((key, time, *aggregates))
    assert_rows_equal(
        result_df.select("key", "time", "total", "before", "after"), expected
    )


def test_with_neighbours(spark, ordering):
    series = random_series(2)

    def build_window_columns(window):
        return {
            "next": F.lead("time").over(window),
            "near": F.sum("x").over(window.rowsBetween(-3, 3)),
        }

    expected = [
        (
            key,
            *row,
            rows[i + 1][0] if i + 1 < len(rows) else None,
            sum(x for _, x in rows[max(0, i - 3) : i + 4]),
        )
        for key, rows in series.items()
        for i, row in enumerate(rows)
    ]
    assert_rows_equal(
        with_neighbours(
            series_to_df(spark, series), ordering, build_window_columns, reach=3
        ),
        expected,
    )


def test_find_runs(spark, ordering):
    series = random_series(3, values=[1.0] * 12 + [2.0, None, None])
    expected = []
    for key, rows in series.items():
        runs = [
            (x, [time for time, _ in run])
            for x, run in groupby(rows, lambda row: row[1])
        ]
        next_starts = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (key, x, t[0], t[-1], len(t), start)
            for (x, t), start in zip(runs, next_starts)
        ]
    result_df = find_runs(series_to_df(spark, series), ordering, ["x"])
    columns = "key", "x", "run_start", "run_end", "run_length", "next_start"
    assert_rows_equal(result_df.select(*columns), expected)


def test_asof_join(spark, slices):
    probes = random_series(4)
    series = random_series(5)
    max_age = 7 * MINUTE
    probes["unknown"], probes["sparse"] = probes["sparse"], probes["dense"]
    expected = []
    for key, rows in probes.items():
        for time, x in rows:
            candidates = [
                row for row in series.get(key, []) if time - max_age <= row[0] <= time
            ]
            expected.append((key, time, x, *max(candidates, default=(None, None))))
    right_df = series_to_df(spark, series).toDF("key", "then", "y")
    joined_df = asof_join(
        series_to_df(spark, probes), right_df, ["key"], "time", "then", max_age, slices
    )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("own_rows", [True, False], ids=["at own rows", "at probes"])
def test_trailing_stats(spark, slices, own_rows):
    series = random_series(6, values=[0.1, 0.2, 0.7] * 20 + [1e30])
    window = timedelta(minutes=17)
    probes = series if own_rows else random_series(7)
    expected = []
    for key, rows in probes.items():
        for time, _ in rows:
            xs = [
                x for event_time, x in series[key] if time - window < event_time <= time
            ]
            stats = (fmean(xs), min(xs), max(xs)) if xs else (None, None, None)
            expected.append((key, time, len(xs), *stats))
    probes_df = None if own_rows else series_to_df(spark, probes)
    df = series_to_df(spark, series)
    result_df = compute_trailing_stats(
        df, ["key"], "time", "x", micros(window), slices, probes_df
    )
    assert_rows_equal(result_df.drop("x"), expected)


def test_exact_percentiles(spark):
    rng = Random(8)
    groups = {
        "spread": [
            rng.randrange(-5 * VALUES_PER_SLICE, 5 * VALUES_PER_SLICE)
            for _ in range(200)
        ],
        "tied": [3] * 19 + [4],
        "single": [-1],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_df(spark, rows, "k string, v bigint")
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p96": 96, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_percentiles(df, ["k"], "v", percentiles), expected)


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_limit(spark, limit, join):
    series = random_series(9)
    labels = {"dense": 1, "single": 2, "unused": 3}
    lookup_df = create_df(spark, labels.items(), "key string, label int")
    joined_df = lookup_join(
        series_to_df(spark, series), lookup_df, ["key"], ["time"], "left", limit
    )
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        joined_df,
        [(k, *row, labels.get(k)) for k, rows in series.items() for row in rows],
    )


def test_lookup_join_replicates_only_hot_key_rows(spark, monkeypatch):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id % 1000) AS key", "id")
    lookup_df = spark.range(1000).toDF("key")
    hinted_dfs = []
    monkeypatch.setattr(
        type(lookup_df), "hint", lambda self, _: hinted_dfs.append(self) or self
    )
    assert (
        lookup_join(df, lookup_df, ["key"], ["id"], broadcast_limit=0).count() == 30_000
    )
    assert_rows_equal(
        hinted_dfs[0].groupBy("key").count().filter("count > 1"), [(7, 6)]
    )


def test_connected_components_of_long_chain_clique_and_self_loop(spark):
    chain = Random(10).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *combinations(range(200, 206), 2),
        (201, 200),
        (300, 300),
    ]
    roots_df = connected_components(create_df(spark, edges, "a int, b int"), "a", "b")
    assert_rows_equal(
        roots_df, [(n, 0) for n in range(1, 100)] + [(n, 200) for n in range(201, 206)]
    )


@pytest.fixture(scope="module")
def gappy_series():
    """Generate series with gaps that track one of two signals, plus (nearly) constant series."""
    rng = Random(11)
    signals = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(2)]
    series = {
        f"s{i:02}": {
            position: signals[i % 2][position] + rng.gauss(0, i / 15)
            for position in rng.sample(range(40), rng.randrange(15, 41))
        }
        for i in range(24)
    }
    series["constant"] = dict.fromkeys(range(40), 0.1)
    series["constant where shared"] = dict.fromkeys(range(40), 0.1) | {99: 5.0}
    series["far from zero"] = {
        position: 1 + 1e-6 * x for position, x in enumerate(signals[0])
    }
    return series


def brute_force_pairs(series):
    for a, b in combinations(sorted(series), 2):
        overlap = sorted(series[a].keys() & series[b].keys())
        xs, ys = ([series[name][position] for position in overlap] for name in (a, b))
        if (
            len(overlap) >= 12
            and len(set(xs)) > 1 < len(set(ys))
            and correlation(xs, ys) >= 0.7
        ):
            yield a, b, len(overlap), correlation(xs, ys)


def create_packed_df(spark, series):
    rows = [
        (name, *entry) for name, entries in series.items() for entry in entries.items()
    ]
    return pack_series(
        create_df(spark, rows, "n string, p bigint, v double"), "n", "p", "v"
    )


@pytest.mark.parametrize("block_size", [2, 1000])
def test_find_correlated_pairs(spark, gappy_series, block_size):
    pairs_df = find_correlated_pairs(
        create_packed_df(spark, gappy_series), 0.7, 12, block_size
    )
    assert_rows_equal(pairs_df, brute_force_pairs(gappy_series))


def test_series_with_insufficient_overlap_share_no_tile(spark):
    series = {
        f"s{i}": {i % 8 * 30 + step: step % 3 for step in range(40)} for i in range(63)
    }
    assert replicate_series_to_tiles(
        create_packed_df(spark, series), 12, block_size=8
    ).count() <= 2 * len(series)


def test_correlation_edges_preserve_connected_components(spark, gappy_series):
    name_pairs = [pair[:2] for pair in brute_force_pairs(gappy_series)]
    pairs_df = create_df(spark, name_pairs, "a string, b string")
    edges_df = find_correlation_edges(
        create_packed_df(spark, gappy_series), 0.7, 12, block_size=14
    )
    assert edges_df.count() < pairs_df.count()
    assert_rows_equal(
        connected_components(edges_df, "name_a", "name_b"),
        collect_rows(connected_components(pairs_df, "a", "b")),
    )
