"""Thresholds for sessionization and for pause, turn and noise detection."""

from dataclasses import dataclass
from datetime import timedelta

KNOT_KMH = 1.852


@dataclass(frozen=True)
class TrackRules:
    """Rules for sessionizing and flagging tracks. All threshold comparisons are strict.

    By default, bearing changes do not wrap at 360 degrees, and a session's first leg is compared against zero
    speed and zero bearing. Both cause false-positive turns; `wrap_bearing` and `skip_first_delta` correct them.
    """

    gap: timedelta = timedelta(minutes=135)
    pause_kmh: float = KNOT_KMH
    speed_change_kmh: float = 0.25 * KNOT_KMH
    turn_deg: float = 15.0
    noise_kmh: float = 30 * KNOT_KMH
    noise_turn_deg: float = 60.0
    wrap_bearing: bool = False
    skip_first_delta: bool = False

    def __post_init__(self) -> None:
        if self.gap <= timedelta(0):
            raise ValueError(f"the session gap must be positive, not {self.gap}")


CLEANING_RULES = TrackRules()
CORRECTED_RULES = TrackRules(wrap_bearing=True, skip_first_delta=True)
ALERTING_RULES = TrackRules(gap=timedelta(minutes=2))
# Flag only physically impossible movement as noise, so that fast or erratic tracks are retained.
PLAUSIBILITY_RULES = TrackRules(noise_kmh=70 * KNOT_KMH, noise_turn_deg=360.0)

STOP_PATTERN_WITHIN = timedelta(seconds=20)
MIN_STOP_DURATION = timedelta(minutes=10)
