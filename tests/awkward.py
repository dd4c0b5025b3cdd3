"""Generate a small edge-case dataset for tests. All data, including invalid rows, is synthetic."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from searoom.functions.clock import DAY, HOUR
from tests.building import (
    LAT,
    LON,
    T0,
    A,
    B,
    C,
    make_collision_reports,
    timestamp_at,
    make_report,
    write_reports,
)

NAN = float("nan")
NAMES = (
    None,
    "",
    " ",
    "None",
    "\tKARIN HØJ\u00a0",
    "Scot",
    "CAESAR",
    "SLÆB 1",
    "HSC X",
    "HSCX",
    "ÆHSC",
    "ALMA",
    "alma ",
    "BERTA, THE",
    "CORA",
    "DORA",
    "ELSA",
    "FRIDA",
)
SHIP_TYPES = (
    None,
    "",
    "Cargo",
    "CARGO ",
    "Tanker",
    "Fishing",
    "Undefined",
    "Sailing",
    "Passenger",
)
DIRTY_VALUES = {
    "mmsi": (
        None,
        "",
        "222222222",
        "123456789",
        "992190001",
        "21900000",
        "219000001\n",
        "００",
    ),
    "timestamp": (
        None,
        "",
        "31/11/2021 08:00:00",
        "1/12/2021 08:00:00",
        "01/01/1969 00:00:07",
    ),
    "latitude": (None, "NaN", "55,2", "91", " 5.52e1 ", "Infinity"),
    "longitude": (None, "n/a", "181", "-Infinity"),
    "sog": (None, "NaN", "-1", "0.49", "0.5", "5", "1.2e1", "102.3"),
    "type_of_mobile": (" ATON ", "Base_Station", ""),
    "navigational_status": ("MOORED ", "At anchor", ""),
}


def _generate_random_walk(
    rng: random.Random, mmsi: str, start: int, n_reports: int
) -> list[dict]:
    """Generate a random walk near a corner of four grid cells, with time gaps at each threshold."""
    t = start
    east = rng.uniform(1, 2.2)
    north = rng.uniform(2.2, 3.4)
    attributes = {"name": rng.choice(NAMES), "ship_type": rng.choice(SHIP_TYPES)}
    sog, velocity = "9.0", (0.0, 0.0)
    reports = []
    for _ in range(n_reports):
        gap_sec = rng.choice((600, 601, 1800, 1801)) if rng.random() < 0.02 else 0
        step_sec = rng.choice((0, 1, 10, 30, 30, 60, 90, 91))
        if rng.random() < 0.1:
            sog = rng.choice(("0.2", "0.2", "1.0", "4.0", "9.0", "14.0"))
            velocity = (
                (rng.uniform(0, 3) - east) / 700,
                (rng.uniform(1.5, 4) - north) / 700,
            )
        if rng.random() < 0.03:
            attributes["name"] = rng.choice(NAMES)
        t += step_sec + gap_sec
        east = east + velocity[0] * step_sec
        north = north + velocity[1] * step_sec
        noise_km = (
            rng.choice((6, 6, -20)) if rng.random() < 0.06 else rng.uniform(0, 0.01)
        )
        reports.append(
            make_report(mmsi, t, east + noise_km, north, sog=sog, **attributes)
        )
    return reports


def _generate_dirty_reports(rng: random.Random, clean_report: dict) -> list[dict]:
    report = dict(clean_report)
    if rng.random() < 0.08:
        column = rng.choice(list(DIRTY_VALUES))
        report[column] = rng.choice(DIRTY_VALUES[column])
    (n_copies,) = rng.choices((1, 2, 3), (90, 8, 2))
    delays = rng.choices((0, 1, 2, 9, -1), (84, 12, 1, 2, 1), k=n_copies)
    return [
        report | {"file_day": report["file_day"] + timedelta(delay)} for delay in delays
    ]


def generate_edge_case_reports(seed: int = 1) -> list[dict]:
    """Generate midnight traffic, shared MMSIs, outliers, stops and duplicate, late or dirty rows."""
    rng = random.Random(seed)
    clean_reports = []
    for day_offset in (-9, -8, -2, 0, 1, 2, 7, 12, 13, 22):
        for mmsi in rng.choices(range(219000010, 219000024), k=5):
            clean_reports += _generate_random_walk(
                rng, str(mmsi), day_offset * DAY - rng.randrange(HOUR), 80
            )
    clean_reports += [
        make_report(C, 5 * DAY - 200 + 10 * n, (0, 15, -25)[n % 3]) for n in range(40)
    ]
    clean_reports += [
        make_report(C, 6 * DAY - 900 + 60 * n, 0.1, 0.1, sog="0") for n in range(40)
    ]
    clean_reports += [
        make_report(C, 8 * DAY + n, 0, 0, latitude="-41.5", longitude="-179.95")
        for n in range(3)
    ]
    clean_reports += make_collision_reports(3 * DAY - 20) + make_collision_reports(
        15 * DAY, A, C, miss_km=0
    )
    reports = [
        report
        for original in clean_reports
        for report in _generate_dirty_reports(rng, original)
    ]
    reports += [make_report(B, 3 * DAY - 200, 0.02, -0.9)] * 300
    rng.shuffle(reports)
    return reports


def _build_delivery_tables(reports: list[dict]) -> dict[str, list[dict]]:
    headers = {
        "# Timestamp,MMSI,Latitude,Longitude,SOG,Name": (
            "timestamp mmsi latitude longitude sog name"
        ),
        "\tSOG_,##mmsi, Longitude ,latitude,TIMESTAMP,Ship.type,": (
            "sog mmsi longitude latitude timestamp ship_type"
        ),
        "Timestamp,MMSI,Latitude,Longitude": "timestamp mmsi latitude longitude",
        "Timestamp,MMSI,Latitude,Longitude,a b,A-B": "timestamp mmsi latitude longitude",
        "Timestamp,Lat.": "timestamp latitude",
        "": "mmsi",
        None: "mmsi",
    }
    rng = random.Random(2)
    attempts = []
    lines = [(999, "line of an unknown delivery")]
    for file_day in sorted({report["file_day"] for report in reports}):
        for _ in range(rng.randint(1, 3)):
            delivery_id, header = (
                len(attempts),
                rng.choices(list(headers), (12, 12, 1, 1, 1, 1, 1))[0],
            )
            attempts.append(
                {
                    "delivery_id": delivery_id,
                    "file_day": file_day,
                    "delivered_at": timestamp_at(rng.randrange(3)),
                    "forced": rng.random() < 0.4,
                    "complete": rng.random() < 0.8,
                    "header_line": header,
                }
            )
            csv_lines = [
                "",
                "   ",
                "\t",
                ",,,",
                "# restarted",
                ' x ,"",\\',
                header or "",
            ]
            for report in (
                report for report in reports if report["file_day"] == file_day
            ):
                fields = [
                    (report[name] or "").strip("\n") for name in headers[header].split()
                ]
                fields = [*fields, "surplus"][: rng.choice((3, *[len(fields)] * 20, 9))]
                csv_lines.append(
                    ",".join(
                        f'"{field}"' if "," in field else field for field in fields
                    )
                )
            lines += [(delivery_id, line) for line in csv_lines]
    line_records = _to_records("line_id delivery_id line", *lines)
    return {"file_deliveries": attempts, "delivery_lines": line_records}


def _to_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert rows to dicts, adding a sequential ID as the first column and padding with nulls."""
    names = columns.split()
    return [
        dict.fromkeys(names) | dict(zip(names, (n, *row))) for n, row in enumerate(rows)
    ]


def _build_small_tables() -> dict[str, list[dict]]:
    collision_t = 3 * DAY - 20
    tips = _to_records(
        "tip_id mmsi_a mmsi_b event_sec collision_t_sec collision_ts",
        (B, f" {A} ", T0 + collision_t + 600),
        (A, B, T0 + collision_t + 600, 0, "junk"),
        (A, B, None, T0 + collision_t - 640),
        (A, B, None, None, "2021-12-13T01:00:00+01:00"),
        (A, B, None, None, "2021-12-12 20:29:00-03:30"),
        (A, B, None, None, "2021-12-13 00:00:00Z"),
        (A, B, None, None, "2021-12-32 00:00:00"),
        (A, B, None, None, "2021-12-13"),
        (A, B, 2**63 - 1),
        (A, B, -(2**63)),
        (A, A, T0 + collision_t),
        (A, None, T0 + collision_t),
        (None, None),
        (A, "222222222", T0 + collision_t),
        *(
            (str(219000010 + n % 14), str(219000010 + n // 14), T0 + DAY)
            for n in range(196)
        ),
    )
    reviews = _to_records(
        "review_id mmsi_a mmsi_b event_time reviewed_at verdict",
        (A, B, timestamp_at(collision_t), timestamp_at(9 * DAY), "close_pass"),
        (f"{B} ", A, timestamp_at(collision_t), timestamp_at(9 * DAY), "collision"),
        (A, B, timestamp_at(collision_t), timestamp_at(10 * DAY), None),
        (A, C, timestamp_at(15 * DAY), timestamp_at(20 * DAY), "collision"),
        (A, A, timestamp_at(0), timestamp_at(DAY), "Collision"),
        ("0", "", timestamp_at(0), timestamp_at(DAY), None),
    )
    areas = _to_records(
        "area_id area_name kind center_lat center_lon radius_nm valid_from valid_to",
        ("everything", "sector", -80.0, -100.0, 20000.0),
        ("corner", "harbour", LAT + 0.025, LON + 0.025, 0.5),
        ("twin of the next", "anchorage", LAT, LON, 1.0, timestamp_at(collision_t)),
        ("twin of the last", "harbour", LAT, LON, 1.0, None, timestamp_at(collision_t)),
        (
            "wrong case",
            "Harbour",
            LAT,
            LON + 360,
            9.0,
            timestamp_at(0),
            timestamp_at(2 * DAY),
        ),
        ("date line", "sector", -41.5, 179.9, 25.0),
        ("no radius", "harbour", LAT, LON, None),
        ("odd radius", "harbour", LAT, LON, NAN),
        ("negative radius", "harbour", LAT, LON, -1.0),
        ("no centre", "harbour", NAN, LON, 50.0),
    )
    profiles = _to_records(
        "profile_id profile_name all_cells pair_limit exclude_passenger require_anomaly"
        " min_approach_km min_diverge_km max_rate_knots max_near_km max_near_excess_km"
        " max_to_near_km distance_penalty",
        ("defaults",),
        ("everything", True, 2**62, False, False),
        ("three", False, 3),
        ("nothing", None, -5),
        ("odd", True, None, True, True, NAN, 9.0, NAN, float("inf"), 0.1, 0.3, -25.0),
    )
    return {
        "encounter_tips": tips + tips[:2],
        "encounter_reviews": reviews,
        "watch_areas": areas,
        "run_profiles": profiles,
    }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> Path:
    reports = generate_edge_case_reports(seed)
    write_reports(data_dir / "ais_reports.parquet", reports)
    for name, records in (
        _build_delivery_tables(reports) | _build_small_tables()
    ).items():
        pq.write_table(pa.Table.from_pylist(records), data_dir / f"{name}.parquet")
    return data_dir
