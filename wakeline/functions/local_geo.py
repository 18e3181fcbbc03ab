"""NumPy version of the haversine distance in `geo`, for Python code that runs on executors."""

import numpy as np

from wakeline.functions.geo import EARTH_RADIUS_M


def metres_between(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    lat_a = np.radians(lat_a)
    lat_b = np.radians(lat_b)
    sin_half_dlat = np.sin((lat_b - lat_a) / 2)
    sin_half_dlon = np.sin((np.radians(lon_b) - np.radians(lon_a)) / 2)
    haversine = sin_half_dlat**2 + np.cos(lat_b) * np.cos(lat_a) * sin_half_dlon**2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(haversine)))
