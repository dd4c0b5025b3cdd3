"""Validation and classification of transmitter IDs (MMSIs)."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholder MMSIs sent by unconfigured transmitters.
DUMMY_IDS = (
    *(str(digit) * 9 for digit in range(10)),
    "123456789",
    "012345678",
    "987654321",
    "000000001",
)
# MMSI ranges by transmitter type, as regex patterns for the leading digits.
ID_RANGES = {
    "ship": "[2-7]",
    "coast_station": "00",
    "aircraft": "111",
    "rescue_transmitter": "970",
    "man_overboard": "972",
    "distress_beacon": "974",
    "navigation_aid": "99",
}


def is_ship_mmsi(mmsi: str) -> Column:
    """Check for a nine-digit, non-placeholder MMSI in the ship range; null for null input."""
    return expr(
        rf"{mmsi} RLIKE r'^{ID_RANGES['ship']}\d{{8}}\z' AND {mmsi} NOT IN {DUMMY_IDS}"
    )


def classify_mmsi(mmsi: str) -> Column:
    """Classify an MMSI as an ``ID_RANGES`` key, "missing", "malformed", "dummy" or "other"."""
    when_clauses = " ".join(
        f"WHEN {mmsi} RLIKE '^{prefix}' THEN '{category}'"
        for category, prefix in ID_RANGES.items()
    )
    return expr(rf"""CASE
            WHEN coalesce({mmsi}, '') = '' THEN 'missing'
            WHEN {mmsi} NOT RLIKE r'^\d{{9}}\z' THEN 'malformed'
            WHEN {mmsi} IN {DUMMY_IDS} THEN 'dummy'
            {when_clauses}
            ELSE 'other'
        END""")
