"""Spatial queries for stops, trips, encounters and places."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import (
    encounters,
    occupancy,
    patterns,
    places,
    resampling,
    routes,
    similarity,
    tracks,
    voyages,
)
from wakeline.plans.lineage import computed_once
from wakeline.queries import inputs
from wakeline.rules import ALERTING_RULES


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive pauses into stops of at least ten minutes, with location, start and end time."""
    return voyages.stop_episodes(inputs.load_stored_tracks(spark, data_dir))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract trips between consecutive stops, with duration and distance."""
    return voyages.extract_trips(
        voyages.build_voyage_log(inputs.load_stored_tracks(spark, data_dir))
    )


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination cell, with typical duration and distance."""
    return voyages.trip_flows(trips(spark, data_dir))


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's deviation from the typical trip between the same two cells."""
    return routes.compute_route_deviation(
        voyages.build_voyage_log(inputs.load_stored_tracks(spark, data_dir))
    )


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vessel's track to whole minutes, interpolating across short gaps."""
    resampled = resampling.resample_to_minutes(
        inputs.load_stored_tracks(spark, data_dir)
    )
    return resampled.rows.select(
        "mmsi", "minute_ts", "latitude", "longitude", "interpolated"
    )


def fleet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly snapshots of each vessel's last known position."""
    return resampling.build_fleet_snapshots(inputs.load_stored_tracks(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels that passed within 500 metres, per day."""
    return encounters.close_encounters(inputs.load_stored_tracks(spark, data_dir).rows)


def rendezvous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stops where two vessels were alongside each other."""
    return encounters.find_rendezvous(stop_episodes(spark, data_dir))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the vessel rendezvous graph."""
    return encounters.find_encounter_groups(rendezvous(spark, data_dir))


def convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of vessels that travel together for at least ten minutes."""
    return encounters.detect_convoys(
        resampling.resample_to_minutes(inputs.load_stored_tracks(spark, data_dir))
    )


def nearest_vessels_at_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest other vessels for each single-vessel stop."""
    ordered_fixes = tracks.order_by_vessel(inputs.usable_fixes(spark, data_dir))
    stops = patterns.detect_vessel_stops(
        tracks.drop_noise(tracks.annotate(ordered_fixes, ALERTING_RULES))
    )
    return encounters.find_nearest_vessels(
        stops, tracks.to_stored_fixes(tracks.annotate(ordered_fixes))
    )


def stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop to its harbour or anchorage cluster, if any."""
    return places.cluster_stops(stop_episodes(spark, data_dir))


def harbour_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupancy and the dwell time of arriving vessels for each harbour or anchorage."""
    stops = computed_once(stop_episodes(spark, data_dir))
    place_assignments = places.cluster_stops(stops).select("start_seq", "place_id")
    return occupancy.compute_daily_occupancy(stops.join(place_assignments, "start_seq"))


def place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by their centrality in the trip graph."""
    return places.rank_places(trip_flows(spark, data_dir))


def fastest_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest sailing time from the ten busiest cells to every cell, along observed routes."""
    return places.find_fastest_passages(trip_flows(spark, data_dir))


def approx_similar_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vessel to another with a nearly identical operating area, if one exists."""
    return similarity.find_similar_vessels(
        inputs.load_stored_tracks(spark, data_dir).rows
    )
