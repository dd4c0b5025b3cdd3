"""Immutable configuration holding all encounter search thresholds."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date

from searoom.functions.clock import day_start_epoch
from searoom.functions.geo import KM_PER_NM

CELL_RULES = ("same", "shifted", "any")
_BOOLEAN_STRINGS = {
    "1": True,
    "true": True,
    "on": True,
    "0": False,
    "false": False,
    "off": False,
}


@dataclass(frozen=True)
class Settings:
    """Thresholds for cleaning, spike removal, pairing, validation and scoring."""

    # Circular search area, UTC date range (inclusive) and minimum speed to count as moving.
    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_nm: float = 50.0
    first_day: date = date(2021, 12, 1)
    last_day: date = date(2021, 12, 31)
    min_sog_knots: float = 0.5

    # A leg between two pings is a jump if it exceeds both the distance and speed thresholds.
    jump_km: float = 1.0
    jump_knots: float = 60.0

    # Maximum distance and time difference for a close ping pair.
    close_km: float = 0.5
    close_sec: int = 90

    # Blocking: close pings must also share a grid cell and a time block. cell_rule is "same" (same
    # cell), "shifted" (same cell of a grid offset by half a cell in x, y, both or neither) or
    # "any". Time blocks span 2 * close_sec unless block_sec is set; time_shift adds blocks offset
    # by half a block.
    grid_deg: float = 0.05
    cell_rule: str = "same"
    block_sec: int = 0
    time_shift: bool = True

    # Selection of vessel pairs for validation.
    exclude_passenger: bool = True
    pair_limit: int = 5000

    # Time window on each side of an encounter: the "near" phase extends to near_sec, and the
    # "pre" and "post" phases span phase_gap_sec to window_sec.
    window_sec: int = 600
    near_sec: int = 60
    phase_gap_sec: int = 180

    # Validation checks.
    min_span_km: float = 0.05
    formation_km: float = 0.15
    min_track_pings: int = 3
    min_pre_pings: int = 1
    min_near_pings: int = 1
    min_approach_km: float = 0.05
    min_diverge_km: float = 0.03
    very_close_km: float = 0.05
    max_rate_knots: float = 80.0
    max_near_km: float = 0.75
    max_near_excess_km: float = 0.75
    max_to_near_km: float = 1.25
    require_anomaly: bool = True
    sail_on_knots: float = 5.0
    sail_on_pings: int = 3

    # Meeting any of these thresholds promotes an encounter from the fallback to the relaxed tier.
    relaxed_approach_km: float = 0.01
    relaxed_dist_km: float = 0.10
    relaxed_near_km: float = 0.25

    # Score weights per km. Approach and divergence are capped at reward_cap_km, and missing
    # distances default to unknown_km.
    approach_reward: float = 2.0
    diverge_reward: float = 1.2
    span_reward: float = 0.1
    reward_cap_km: float = 3.0
    distance_penalty: float = 25.0
    near_penalty: float = 10.0
    to_near_penalty: float = 3.0
    unknown_km: float = 10.0

    # Score penalty per failed check.
    tug_like_cost: float = 100.0
    always_close_cost: float = 30.0
    stationary_cost: float = 30.0
    implausible_cost: float = 100.0
    thin_context_cost: float = 30.0
    inconsistent_cost: float = 100.0
    sailed_on_cost: float = 80.0

    def __post_init__(self) -> None:
        if self.cell_rule not in CELL_RULES:
            raise ValueError(
                f"cell_rule must be one of {CELL_RULES}, not {self.cell_rule!r}"
            )
        for name, value in asdict(self).items():
            if isinstance(value, float) and not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number")
        if self.last_day < self.first_day:
            raise ValueError("last_day lies before first_day")
        if min(self.grid_deg, self.close_km, self.window_sec) <= 0:
            raise ValueError("grid_deg, close_km and window_sec must be positive")
        if min(self.close_sec, self.block_sec) < 0:
            raise ValueError("close_sec and block_sec must not be negative")
        if self.close_sec > 2 * self.window_sec:
            raise ValueError("the window must hold an encounter's own two pings")

    @property
    def radius_km(self) -> float:
        return self.radius_nm * KM_PER_NM

    @property
    def period(self) -> tuple[int, int]:
        """Inclusive start and end of the search period, in epoch seconds."""
        return (
            day_start_epoch(self.first_day),
            day_start_epoch(self.last_day, days_later=1) - 1,
        )

    @property
    def time_block_sec(self) -> int:
        return self.block_sec or max(2 * self.close_sec, 1)

    def as_dict(self) -> dict:
        """Return the settings as a JSON-serialisable dict."""
        return {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in asdict(self).items()
        }

    def with_assignments(self, assignments: Iterable[str]) -> Settings:
        """Return a copy with command-line overrides of the form ``name=value`` applied."""
        defaults = asdict(Settings())
        parsers = {bool: _parse_bool, date: date.fromisoformat}
        overrides = {}
        for assignment in assignments:
            name, _, text = assignment.partition("=")
            if name not in defaults:
                raise ValueError(f"unknown setting {name!r}")
            field_type = type(defaults[name])
            overrides[name] = parsers.get(field_type, field_type)(text)
        return replace(self, **overrides)


def _parse_bool(text: str) -> bool:
    if text.lower() not in _BOOLEAN_STRINGS:
        raise ValueError(f"{text!r} is none of {', '.join(_BOOLEAN_STRINGS)}")
    return _BOOLEAN_STRINGS[text.lower()]


DEFAULTS = Settings()
