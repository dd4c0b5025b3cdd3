"""Searoom: find collision-like encounters between vessels in AIS position reports, on Spark."""

from searoom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
__version__ = "0.2.0"
