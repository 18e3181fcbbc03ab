"""Tests that skew-resistant plans match their naive equivalents and distribute the work across tasks."""

import math
import random
from itertools import groupby, pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import make_fixes_df, make_df, setting, collect_tuples
from tests.comparing import assert_same_rows
from wakeline.operators import despiking, identities, tracks, voyages
from wakeline.plans import components, joins, ordered, proximity
from wakeline.plans.components import connected_components
from wakeline.plans.density import dbscan
from wakeline.plans.graph_blocks import page_rank, shortest_paths
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import get_checkpoint_root
from wakeline.plans.ordered import Ordered
from wakeline.plans.proximity import pairs_within
from wakeline.plans.sizing import MIN_SLICE_ROWS_SETTING
from wakeline.queries.catalog import QUERIES
from wakeline.sources.tables import read_table

POINTS_SCHEMA = "id bigint, latitude double, longitude double"
EDGES_SCHEMA = "node bigint, target bigint, weight bigint"


@pytest.fixture
def dice():
    return random.Random(3)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def index_points_by_id(points):
    return {
        point_id: {"latitude": latitude, "longitude": longitude}
        for point_id, latitude, longitude in points
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_propagate_state_across_slices_including_empty_ones(
    spark, tiny_slices, dice, keys
):
    rows = [
        (
            dice.choice(["hot", "hot", None, f"cold {position % 9}"]),
            position,
            dice.choice([dice.randint(-99, 99), None]),
        )
        for position in range(1200)
    ]
    rows = [
        (key, position, None if 300 < position < 500 else value)
        for key, position, value in rows
    ]
    sequences = Ordered.of(
        make_df(spark, rows, "key string, place bigint, value bigint"), keys, ["place"]
    )
    assert sequences.is_sliced
    scans = {
        "previous": ordered.previous("place"),
        "following": ordered.following("place"),
        "latest": ordered.forward_fill("value"),
        "upcoming": ordered.backward_fill("value"),
        "total": ordered.running_sum("value"),
        "remaining": ordered.running_count(backward=True),
        "lowest_ahead": ordered.running_min("value", backward=True),
        "highest_before": ordered.running_max("value", inclusive=False),
    }
    filtered_rows = [row for row in rows if not 700 < row[1] < 900]
    expected = []
    for key, position, _ in filtered_rows:
        partition_rows = [
            (i, value)
            for row_key, i, value in filtered_rows
            if row_key == key or not keys
        ]
        prefix_values = [
            value for i, value in partition_rows if i <= position and value is not None
        ]
        suffix_values = [
            value for i, value in partition_rows if i >= position and value is not None
        ]
        expected.append(
            (
                position,
                max((i for i, _ in partition_rows if i < position), default=None),
                min((i for i, _ in partition_rows if i > position), default=None),
                prefix_values[-1] if prefix_values else None,
                suffix_values[0] if suffix_values else None,
                sum(prefix_values) if prefix_values else None,
                sum(i >= position for i, _ in partition_rows),
                min(suffix_values, default=None),
                max(
                    (
                        value
                        for i, value in partition_rows
                        if i < position and value is not None
                    ),
                    default=None,
                ),
            )
        )
    scanned = sequences.where("place <= 700 OR place >= 900").scan(**scans)
    assert_same_rows(scanned.rows.select("place", *scans), expected)


def test_rows_with_same_key_and_timestamp_are_distributed_evenly(spark, tiny_slices):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"),
        F.lit(0).alias("ts"),
        "id",
    )
    sequences = Ordered.of(df, ["key"], ["ts", "id"])
    assert (
        sequences.rows.groupBy(*sequences.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30_000 / 16
    )


def test_source_read_count_is_independent_of_scan_count(spark, sliced_dir):
    fixes_df = read_table(spark, sliced_dir, "position_fixes")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ordered_fixes = tracks.order_by_vessel(
        tracks.filter_usable_fixes(fixes_df.mapInArrow(count_rows, fixes_df.schema))
    )
    # One pass samples the table for slice boundaries, one materializes the hot-key rows, and one reads the rest.
    assert ordered_fixes.is_sliced and rows_read.value == 2 * fixes_df.count()
    assert (
        voyages.extract_trips(
            voyages.build_voyage_log(
                tracks.to_stored_fixes(tracks.annotate(ordered_fixes))
            )
        ).count()
        > 0
    )
    assert rows_read.value == 3 * fixes_df.count()


def test_despiking_shared_mmsi_takes_one_pass_per_gap_not_per_slice(
    spark, tiny_slices, monkeypatch
):
    fixes = [
        ("0", 600 * step + vessel, vessel / 10, vessel % 7)
        for step in range(24)
        for vessel in range(step > 20, 500)
    ]
    ordered_fixes = tracks.order_by_vessel(make_fixes_df(spark, fixes))
    walk_calls = []
    original_walk = despiking._walk
    monkeypatch.setattr(
        despiking,
        "_walk",
        lambda *args: walk_calls.append(None) or original_walk(*args),
    )
    actual_df = despiking.despike(ordered_fixes, wave_rows=1).select(
        "seq", "prev_seq", "skipped"
    )
    assert ordered_fixes.cuts.count > 25 and len(walk_calls) <= 4
    (track,) = by_hand.group_rows(
        ordered_fixes.rows.toArrow().to_pylist(), ("mmsi",), ("ts", "seq")
    ).values()
    assert_same_rows(
        actual_df,
        [(fix["seq"], *values) for fix, *values in by_hand.despike_track(track)],
    )


def test_nearest_neighbour_search_limits_candidate_pairs_on_dense_data(
    spark, dice, monkeypatch
):
    rows = [
        (point_id, dice.uniform(0, 0.002), dice.uniform(0, 0.002))
        for point_id in range(3000)
    ]
    dense_df = make_df(spark, rows, POINTS_SCHEMA)
    candidate_counts = []

    def pairs_within_spy(probes_df, sites_df, radius_m, **kwargs):
        grid = proximity.Grid(3 * radius_m)
        probe_cells_df = grid.in_cells_within(
            probes_df, proximity.Point.of("a"), radius_m
        )
        candidate_counts.append(
            probe_cells_df.join(
                grid.in_own_cell(sites_df, proximity.Point.of("b")),
                list(proximity.CELL_KEYS),
            ).count()
        )
        return pairs_within(probes_df, sites_df, radius_m, **kwargs)

    monkeypatch.setattr(proximity, "pairs_within", pairs_within_spy)
    probes_df = dense_df.select("id", F.struct("*").alias("a"))
    sites_df = dense_df.select(F.struct("*").alias("b"))
    search_options = {
        "count": 1,
        "probe_id": "id",
        "tie_break": "b.id",
        "condition": F.expr("a.id != b.id"),
        "widenings": 0,
    }
    nearest = dict(
        collect_tuples(
            proximity.nearest_within(
                probes_df, sites_df, 90.0, **search_options
            ).selectExpr("id", "b.id AS other")
        )
    )
    points = index_points_by_id(rows)
    assert len(nearest) == len(rows) and sum(candidate_counts) < 100 * len(rows)
    for a in range(0, len(rows), 100):
        assert nearest[a] == min(
            points.keys() - {a}, key=lambda b: by_hand.haversine_m(points[a], points[b])
        )


def test_nearest_neighbour_search_takes_one_pass_on_sparse_data(
    spark, dice, monkeypatch
):
    rows = [
        (point_id, dice.uniform(0, 0.5), dice.uniform(0, 0.5))
        for point_id in range(200)
    ]
    sparse_df = make_df(spark, rows, POINTS_SCHEMA)
    calls = []
    monkeypatch.setattr(
        proximity,
        "pairs_within",
        lambda *args, **kwargs: calls.append(args) or pairs_within(*args, **kwargs),
    )
    probes_df = sparse_df.select("id", F.struct("*").alias("a"))
    sites_df = sparse_df.select(F.struct("*").alias("b"))
    search_options = {
        "count": 1,
        "probe_id": "id",
        "tie_break": "b.id",
        "condition": F.expr("a.id != b.id"),
    }
    actual = dict(
        collect_tuples(
            proximity.nearest_within(
                probes_df, sites_df, 2000.0, **search_options
            ).selectExpr("id", "b.id AS other")
        )
    )
    points = index_points_by_id(rows)
    nearest = {
        a: min(
            (by_hand.haversine_m(points[a], points[b]), b) for b in points.keys() - {a}
        )
        for a in points
    }
    assert actual == {
        a: b for a, (distance_m, b) in nearest.items() if distance_m <= 2000
    }
    assert len(calls) == 1


@pytest.mark.parametrize("slice_rows", [5, 25_000])
def test_splitting_shared_mmsi_avoids_repeated_passes_over_all_edges(
    spark, dice, monkeypatch, slice_rows
):
    reports = [
        ("0", 30 * step, vessel, step / 500)
        for step in range(400)
        for vessel in range(3)
    ]
    duplicates = [*dice.sample(reports, 100), *[reports[7]] * 200, ("0", 0, -0.0, 0.0)]
    fixes = dice.sample(reports + duplicates, len(reports + duplicates))
    edge_counts = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: edge_counts.append(args[0].count()) or original_contract(*args),
    )
    with (
        setting(spark, MIN_SLICE_ROWS_SETTING, slice_rows),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        actual_df = identities.split_shared_identities(
            make_fixes_df(spark, fixes)
        ).select("seq", "track_id", "track_reports")
    sorted_reports = sorted(
        (report[1], fixes.index(report) + 1, report[2]) for report in reports
    )
    fragment_starts = [
        next(fragment)
        for _, fragment in groupby(sorted_reports, key=lambda report: report[2])
    ]
    track_ids = {
        vessel: min(
            seq
            for _, seq, fragment_vessel in fragment_starts
            if fragment_vessel == vessel
        )
        for vessel in range(3)
    }
    assert_same_rows(
        actual_df,
        [
            (seq, track_ids[vessel], 400)
            for seq, (_, _, vessel, _) in enumerate(fixes, 1)
        ],
    )
    assert sum(edge_counts) < len(reports) / 4


def test_chain_components_are_independent_of_edge_order(spark, tiny_slices, dice):
    nodes = dice.sample(range(1000), 200)
    edges = [*pairwise(nodes[:150]), *pairwise(nodes[150:198]), tuple(nodes[198:])]
    edges_df = make_df(
        spark,
        [(*edge, dice.randrange(5)) for edge in edges],
        "a bigint, b bigint, place bigint",
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 20):
        components_df = components.chain_components(
            edges_df, ["place"], edges_in_memory=20
        )
    assert sorted(collect_tuples(components_df)) == sorted(
        by_hand.find_components(edges).items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, dice, how):
    left_df = make_df(
        spark,
        [(dice.choice([1, 1, 2, None, n]), n) for n in range(300)],
        "key bigint, id bigint",
    )
    right_df = make_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (17, "d")], "key int, name string"
    )
    joined_df = salted_join(left_df, right_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how).toArrow())


def test_all_hot_keys_are_salted_even_if_too_many_to_broadcast(
    spark, tiny_slices, monkeypatch
):
    join_inputs = []
    original_join = joins._join_fanned_out
    monkeypatch.setattr(joins, "MAX_SLICES", 4)
    monkeypatch.setattr(
        joins,
        "_join_fanned_out",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    skewed_df = spark.range(900).select(
        "id", F.when(F.col("id") < 300, 0).otherwise(F.col("id") % 20).alias("key")
    )
    assert_same_rows(
        salted_join(skewed_df, spark.range(20).toDF("key"), ["key"]).select(
            "id", "key"
        ),
        skewed_df.toArrow(),
    )
    assert join_inputs[-1].where("_fanout > 2").count() == 900


@pytest.mark.parametrize("radius_m", [150, 1500])
def test_pairs_within_finds_all_pairs_at_poles_and_antimeridian(
    spark, tiny_slices, dice, radius_m
):
    coords = [(90.0, 5.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    for _ in range(60):
        coords += [
            (sign * dice.uniform(89.98, 90), dice.uniform(-180, 180))
            for sign in (1, -1)
        ]
        coords += [
            (
                latitude + dice.gauss(0, 0.005),
                math.remainder(dice.gauss(180, 0.01), 360),
            )
            for latitude in (0, 70)
        ]
    rows = [(point_id, *coord) for point_id, coord in enumerate(coords)]
    points = index_points_by_id(rows)
    points_df = make_df(spark, rows, POINTS_SCHEMA).select(F.struct("*"))
    pairs_df = pairs_within(
        points_df.toDF("a"), points_df.toDF("b"), radius_m
    ).selectExpr("a.id AS a", "b.id AS b")
    expected = [
        (a, b)
        for a in points
        for b in points
        if by_hand.haversine_m(points[a], points[b]) <= radius_m
    ]
    assert_same_rows(pairs_df, expected)


def test_connected_components_of_chain_and_star_graphs_in_small_batches(
    spark, tiny_slices, dice
):
    nodes = [dice.choice("aZ\uff21\U0001f6a2") + str(i) for i in range(260)]
    edges = [*pairwise(nodes[:150]), *((nodes[150], node) for node in nodes[151:])]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 20):
        components_df = connected_components(
            make_df(spark, edges, "a string, b string"), edges_in_memory=20
        )
    assert dict(collect_tuples(components_df)) == by_hand.find_components(edges)


def test_dbscan_separates_clusters_just_beyond_radius(spark, tiny_slices, dice):
    degrees_per_metre = 1 / 111_125.1
    north_offsets_m = [0, 299.5, 600.5]
    coords = [
        (north_m * degrees_per_metre, 20 + dice.uniform(0, 400) * degrees_per_metre)
        for north_m in north_offsets_m
        for _ in range(40)
    ]
    coords += [(5.0, 180.0), (5.0, -180.0)] * 30
    coords += [
        (
            dice.uniform(0, 3000) * degrees_per_metre,
            math.remainder(dice.gauss(180, 0.01), 360),
        )
        for _ in range(90)
    ]
    rows = [
        (point_id, *coord)
        for point_id, coord in enumerate(dice.sample(coords, len(coords)))
    ]
    expected = by_hand.density_clusters(index_points_by_id(rows), 300, 3)
    assert {(is_core, cluster is None) for is_core, cluster in expected.values()} == {
        (1, 0),
        (0, 0),
        (0, 1),
    }
    clusters_df = dbscan(make_df(spark, rows, POINTS_SCHEMA), 300, 3)
    assert_same_rows(
        clusters_df,
        [(point_id, *assignment) for point_id, assignment in expected.items()],
    )


@pytest.fixture
def cut_graph(spark, tiny_slices, dice):
    """Return weighted edges for a graph with a main component too large for one block, plus a small component."""
    edges = {
        (a, a + dice.choice([-1, 1, 2, 3, 9])) for a in dice.choices(range(60), k=160)
    } | {(100, 101)}
    return [(a, b, dice.randint(1, 4)) for a, b in sorted(edges)]


def test_page_rank_across_blocks(spark, cut_graph):
    scores = dict(
        collect_tuples(
            page_rank(make_df(spark, cut_graph, EDGES_SCHEMA), tolerance=1e-6)
        )
    )
    assert scores == pytest.approx(by_hand.page_rank(cut_graph), rel=1e-6)


def test_shortest_paths_across_blocks(spark, cut_graph):
    source_nodes = [cut_graph[0][0], cut_graph[9][0], 100]
    paths_df = shortest_paths(
        make_df(spark, cut_graph, EDGES_SCHEMA),
        make_df(spark, zip(source_nodes), "node bigint"),
    )
    assert_same_rows(
        paths_df,
        [
            (node, *path)
            for node, path in by_hand.shortest_paths(cut_graph, source_nodes).items()
        ],
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_annotation_uses_one_shuffle_and_one_sort_with_column_pruning(
    spark, sliced_dir
):
    plan = get_physical_plan(QUERIES["annotate_tracks"](spark, sliced_dir))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert "received_at" not in plan and "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize(
    "name", ["long_term_stops", "close_encounters", "feed_outages"]
)
def test_plans_use_equi_joins_and_avoid_python_udfs_and_single_partitions(
    spark, sliced_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sliced_dir))
    assert not [
        node
        for node in ("NestedLoop", "Cartesian", "Python", "SinglePartition")
        if node in plan
    ]
