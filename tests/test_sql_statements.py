"""Tests that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from tests.building import setting
from tests.comparing import assert_same_rows, run_reference_query
from wakeline.plans.sizing import MIN_SLICE_ROWS_SETTING
from wakeline.queries import sql, streams
from wakeline.queries.catalog import QUERIES
from wakeline.streaming.replay import LOADS_SETTING

SQL_QUERY_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in resources.files(sql).iterdir()
    if file.name.endswith(".sql")
)
STREAMING_QUERY_NAMES = [name for name in SQL_QUERY_NAMES if hasattr(streams, name)]
BATCH_QUERY_NAMES = [
    name for name in SQL_QUERY_NAMES if name not in STREAMING_QUERY_NAMES
]
SAMPLE_QUERY_NAMES = [
    "clean_tracks",
    "annotate_tracks",
    "long_term_stops",
    "trips",
    "close_encounters",
    "track_cleaning_job",
]


@pytest.fixture(scope="module")
def batch_results(spark, awkward_dir):
    with setting(spark, MIN_SLICE_ROWS_SETTING, 5):
        return run_queries_concurrently(spark, awkward_dir, BATCH_QUERY_NAMES)


@pytest.fixture(scope="module")
def stream_results(spark, awkward_dir):
    with setting(spark, LOADS_SETTING, 3):
        return run_queries_concurrently(spark, awkward_dir, STREAMING_QUERY_NAMES)


@pytest.fixture(scope="module")
def sample_results(spark, samples):
    return run_queries_concurrently(spark, str(samples / "sf0.01"), SAMPLE_QUERY_NAMES)


def run_queries_concurrently(spark, data_dir, query_names):
    """Run the queries in a thread pool and return their futures, keyed by query name.

    Small queries spend most of their time in Spark planning and scheduling, so several can run at once.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


def assert_matches_reference(futures, data_dir, query_name):
    expected = run_reference_query(data_dir, query_name)
    assert expected.num_rows > 0
    assert_same_rows(futures[query_name].result(), expected)


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_batch_query_matches_reference_on_sliced_edge_case_data(
    batch_results, awkward_dir, name
):
    assert_matches_reference(batch_results, awkward_dir, name)


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_streaming_query_matches_reference_on_edge_case_data_with_two_restarts(
    stream_results, awkward_dir, name
):
    assert_matches_reference(stream_results, awkward_dir, name)


@pytest.mark.parametrize("name", SAMPLE_QUERY_NAMES)
def test_query_matches_reference_on_sample_data_with_default_settings(
    sample_results, samples, name
):
    assert_matches_reference(sample_results, samples / "sf0.01", name)
