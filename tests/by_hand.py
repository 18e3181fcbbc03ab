"""Brute-force reference implementations of operators that SQL cannot express, written for clarity rather than speed."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta

import numpy as np


def haversine_m(a: dict, b: dict) -> float:
    lat_a, lat_b, delta_lon = map(
        math.radians, (a["latitude"], b["latitude"], b["longitude"] - a["longitude"])
    )
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    )
    return 12_734_000 * math.asin(min(1.0, math.sqrt(haversine)))


def group_rows(
    rows: Iterable[dict], keys: tuple[str, ...], order_by: tuple[str, ...]
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order_by]):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def group_by_session(fixes: Iterable[dict]) -> Iterable[list[dict]]:
    return group_rows(fixes, ("mmsi", "session_start"), ("ts",)).values()


def parse_line(line: str) -> tuple | None:
    """Parse a line into (epoch milliseconds, mmsi, latitude, longitude), or return None if it is invalid."""
    try:
        time, mmsi, *position = (
            field.strip("".join(map(chr, range(33)))) for field in line.split(",")[:4]
        )
        epoch, latitude, longitude = (
            float(text.replace("_", "?")) for text in (time, *position)
        )
        millis = int(epoch) * (1000 if len(str(int(epoch))) == 10 else 1)
        datetime(1970, 1, 1) + timedelta(milliseconds=millis)
    except (ValueError, OverflowError):
        return None
    return (
        (millis, mmsi, latitude, longitude)
        if math.isfinite(latitude) and math.isfinite(longitude)
        else None
    )


def file_contents(appends: Iterable[dict]) -> dict[str, bytes]:
    appends_by_file = group_rows(appends, ("file_path",), ("append_no",))
    chunks = {
        path: {row["append_no"]: row["chunk"] for row in rows}
        for (path,), rows in appends_by_file.items()
    }
    return {
        path: b"".join(deduped_chunks.values())
        for path, deduped_chunks in chunks.items()
    }


def split_complete_lines(content: bytes) -> list[tuple[int, str]]:
    """Return the end byte offset and text of each terminated line."""
    matches = re.finditer(rb"([^\r\n]*)(\r\n|\n|\r(?=[\s\S]))", content)
    return [(match.end(), match[1].decode(errors="replace")) for match in matches]


def despike_track(track: list[dict]) -> Iterable[tuple[dict, int | None, int]]:
    last_valid_fix, num_skipped = None, 0
    for fix in track:
        if last_valid_fix is not None and fix["ts"] - last_valid_fix["ts"] <= timedelta(
            minutes=135
        ):
            seconds = (fix["ts"] - last_valid_fix["ts"]) // timedelta(seconds=1)
            if seconds == 0 or 3.6 * haversine_m(last_valid_fix, fix) / seconds > 55.56:
                num_skipped += 1
                continue
        yield fix, last_valid_fix and last_valid_fix["seq"], num_skipped
        last_valid_fix, num_skipped = fix, 0


def apply_kalman_filter(
    seconds: list[float], measurements: Iterable[float]
) -> list[float]:
    first, *rest = measurements
    state = np.array([first, 0.0])
    covariance = np.eye(2) * 100
    estimates = [first]
    for dt, measurement in zip(np.diff(seconds), rest):
        transition = np.array([[1, dt], [0, 1]])
        state = transition @ state
        covariance = transition @ covariance @ transition.T + 0.01 * np.array(
            [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
        )
        gain = covariance[:, 0] / (covariance[0, 0] + 100)
        state = state + gain * (measurement - state[0])
        covariance = covariance - np.outer(gain, covariance[0])
        estimates.append(state[0])
    return estimates


def simplify_track(track: list[dict], first: int, last: int) -> set[int]:
    a, b = track[first], track[last]

    def interpolation_error_m(index: int) -> float:
        fraction = (track[index]["ts"] - a["ts"]) / (b["ts"] - a["ts"])
        latitude = a["latitude"] + (b["latitude"] - a["latitude"]) * fraction
        longitude = (
            a["longitude"]
            + math.remainder(b["longitude"] - a["longitude"], 360) * fraction
        )
        return haversine_m(track[index], {"latitude": latitude, "longitude": longitude})

    split_index = max(range(first + 1, last), key=interpolation_error_m, default=None)
    if split_index is None or interpolation_error_m(split_index) <= 50:
        return {first, last}
    return simplify_track(track, first, split_index) | simplify_track(
        track, split_index, last
    )


def frechet_distance(track_a: list[dict], track_b: list[dict]) -> float:
    distances = np.full((len(track_a) + 1, len(track_b) + 1), math.inf)
    distances[0, 0] = 0
    for i, a in enumerate(track_a):
        for j, b in enumerate(track_b):
            distances[i + 1, j + 1] = max(
                haversine_m(a, b),
                min(distances[i, j], distances[i, j + 1], distances[i + 1, j]),
            )
    return distances[-1, -1]


def find_components(edges: Iterable[tuple]) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def density_clusters(
    points: dict[int, dict], radius_m: float, min_points: int
) -> dict[int, tuple]:
    neighbours = {
        a: [b for b in points if haversine_m(points[a], points[b]) <= radius_m]
        for a in points
    }
    core_ids = {
        point_id
        for point_id, neighbour_ids in neighbours.items()
        if len(neighbour_ids) >= min_points
    }
    labels = find_components(
        (a, b) for a in core_ids for b in neighbours[a] if b in core_ids
    )
    return {
        a: (
            a in core_ids,
            min((labels[b] for b in neighbours[a] if b in core_ids), default=None),
        )
        for a in points
    }


def page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def shortest_paths(edges: list[tuple], origins: Iterable) -> dict:
    best_paths = {origin: (0, 0, origin) for origin in origins}
    for _ in edges:
        for source, target, weight in edges:
            if source in best_paths:
                cost, hops, origin = best_paths[source]
                best_paths[target] = min(
                    (cost + weight, hops + 1, origin),
                    best_paths.get(target, (math.inf,)),
                )
    return best_paths
