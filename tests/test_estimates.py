"""Check that approximate results stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_df, setting, collect_tuples
from tests.comparing import run_reference_query, run_sql
from wakeline.operators import similarity, sketches
from wakeline.queries import reports, streams


def quantile_bounds(values, quantile, rank_error):
    values, count = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * count)
    high = math.ceil((quantile + rank_error) * count) + 1
    return values[max(low, 1) - 1], values[min(high, count) - 1]


def test_distinct_vessel_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    vessels_by_group = defaultdict(list)
    for fix in run_reference_query(awkward_dir, "mappable_fixes").to_pylist():
        y = math.floor(fix["latitude"])
        x = math.floor(fix["longitude"])
        day = fix["ts"].date()
        for group in (
            ("area_day", y, x, day),
            ("area", y, x, None),
            ("day", None, None, day),
        ):
            vessels_by_group[group].append(fix["mmsi"])
    actual = collect_tuples(reports.approx_distinct_vessels(spark, awkward_dir))
    assert Counter(actual) == Counter(
        (*group, len(ids), len(set(ids))) for group, ids in vessels_by_group.items()
    )


def test_distinct_vessel_estimates_are_accurate_and_ignore_duplicates_at_high_cardinality(
    spark,
):
    fixes_df = spark.range(90_000).select(
        F.col("id").cast("string").alias("mmsi"),
        (F.col("id") % 3).alias("latitude"),
        F.lit(0).alias("longitude"),
        F.lit(at(0)).alias("ts"),
    )
    baseline_df, duplicated_df = (
        sketches.build_vessel_sketches(df)
        for df in (fixes_df, fixes_df.union(fixes_df).repartition(5))
    )
    estimates = sorted(
        collect_tuples(
            sketches.estimate_distinct_vessels(baseline_df), "vessels", "fixes"
        )
    )
    assert all(
        estimate == pytest.approx(exact, rel=0.05) for estimate, exact in estimates
    )
    assert sorted(
        collect_tuples(sketches.estimate_distinct_vessels(duplicated_df), "vessels")
    ) == [row[:1] for row in estimates]
    assert baseline_df.agg(F.max(F.length("sketch"))).first()[0] < 70_000


def test_delay_quantiles(spark, samples):
    data_dir = str(samples / "sf0.01")
    sql = "SELECT feed, list(epoch_ms(received_at) - epoch_ms(ts)) FROM position_fixes WHERE ts NOTNULL GROUP BY feed"
    delays = dict(collect_tuples(run_sql(data_dir, sql)))
    actual = collect_tuples(streams.stream_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1:3] for row in actual} == {
        feed: (len(ms), max(ms)) for feed, ms in delays.items()
    }
    for feed, _, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.99), estimates):
            low, high = quantile_bounds(delays[feed], quantile, 0)
            assert low - abs(low) * 0.01 <= estimate <= high + abs(high) * 0.01


def test_finds_heavy_hitters_among_many_rare_ids(spark):
    rng = random.Random(5)
    ids = (
        [""] * 2000
        + ["just"] * 100
        + ["under half"] * 49
        + [f"rare {n // 2}" for n in range(7851)]
    )
    rows = [(at(86400 * day), mmsi) for day in range(2) for mmsi in ids]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1000):
        fixes_df = make_df(
            spark, rng.sample(rows, len(rows)), "received_at timestamp, mmsi string"
        )
        actual = collect_tuples(
            sketches.find_heavy_hitters(fixes_df.coalesce(3)),
            "mmsi",
            "day_lines",
            "est_lines",
        )
    assert (
        sorted(row[:2] for row in actual) == [("", 10_000)] * 2 + [("just", 10_000)] * 2
    )
    assert all(0 < ids.count(mmsi) - estimate <= 25 for mmsi, _, estimate in actual)


def assert_partners_near_optimal(matches, visits):
    cells_by_vessel = defaultdict(set)
    for mmsi, *cell in visits:
        cells_by_vessel[mmsi].add(tuple(cell))

    def jaccard(a, b):
        return len(cells_by_vessel[a] & cells_by_vessel[b]) / len(
            cells_by_vessel[a] | cells_by_vessel[b]
        )

    score_by_vessel = {mmsi: score for mmsi, _, _, score in matches}
    assert len(score_by_vessel) == len(matches) > 0
    for mmsi, other_mmsi, shared_count, score in matches:
        assert mmsi != other_mmsi and shared_count == len(
            cells_by_vessel[mmsi] & cells_by_vessel[other_mmsi]
        )
        assert score == jaccard(mmsi, other_mmsi) >= 0.5
    for mmsi in cells_by_vessel:
        best_score = max(
            jaccard(mmsi, other_mmsi)
            for other_mmsi in cells_by_vessel
            if other_mmsi != mmsi
        )
        assert best_score < 0.6 or score_by_vessel[mmsi] >= best_score - 0.1


def test_finds_similar_vessels_in_dense_cells(spark, tiny_slices):
    rng = random.Random(9)
    visits = [
        (f"v{n}", 0, cell)
        for n in range(200)
        for cell in rng.sample(range(16), rng.randint(3, 9))
    ]
    visits += [(f"moored {n}", 5, 5) for n in range(100)]
    visits_df = make_df(spark, visits, "mmsi string, cell_y int, cell_x int")
    assert_partners_near_optimal(
        collect_tuples(similarity.find_similar_vessels(visits_df)), visits
    )


def test_lsh_prunes_most_dissimilar_pairs_with_shared_cells(spark):
    rng = random.Random(2)
    visits = [
        (f"v{n}", cell, 20) for n in range(1000) for cell in rng.sample(range(100), 20)
    ]
    empty_matches_df = make_df(
        spark, [], "mmsi string, other_mmsi string, similarity double"
    )
    candidates_df = similarity.find_lsh_candidates(
        make_df(spark, visits, "mmsi string, cell bigint, size bigint"),
        empty_matches_df,
        0.5,
        0.1,
    )
    assert candidates_df.count() < 0.03 * 1000**2
