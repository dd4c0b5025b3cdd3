"""Map data for encounters: projected tracks, map frames and GeoJSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    min_by,
    sequence,
    sort_array,
    to_json,
)

from searoom.functions.clock import time_bucket, select_with_timestamps
from searoom.functions.geo import mercator_x, mercator_y
from searoom.functions.planning import broadcast_if_small
from searoom.functions.text import to_display_label
from searoom.operators.cleaning import TRACK_ORDER
from searoom.operators.copies import expand_duplicates
from searoom.operators.joins import prefilter_time_range
from searoom.operators.pairing import VESSEL_PAIR
from searoom.operators.windows import SIDES, WINDOW_KEY, explode_sides, get_window_pings
from searoom.settings import DEFAULTS, Settings

# Each map edge is padded by this fraction of the content's extent, plus this many metres.
MAP_MARGIN_FRACTION = 0.3
MAP_MARGIN_M = 500
# One task indexes a vessel's tracks per time bucket of this many windows, unless the vessel is
# skewed: it has a bucket with more than this many pings beyond the first of each second.
WINDOWS_PER_BUCKET = 6
MAX_EXTRA_PINGS = 100_000


def build_map_tracks(
    encounters: DataFrame,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return both vessels' reports around each encounter, numbered and in Web Mercator metres.

    ``ids`` are the columns that uniquely identify an encounter. Pings are indexed in deduplicated
    form, and duplicates are expanded afterwards.
    """
    named_encounters = encounters.select(
        *dict.fromkeys((*ids, *WINDOW_KEY)), "name_a", "name_b"
    )
    pings = _get_indexed_pings(
        named_encounters, tracks, settings, [*ids, "mmsi"]
    ).withColumns(
        {
            "vessel_label": to_display_label(expr("if(side = 'a', name_a, name_b)")),
            "x_m": mercator_x("lon"),
            "y_m": mercator_y("lat"),
        }
    )
    numbered = (
        expand_duplicates(pings)
        .withColumn("seq", expr("n_before + copy_no"))
        .selectExpr("*", "seq = 1 AS is_start", "seq = n_in_track AS is_end")
    )
    return select_with_timestamps(
        numbered,
        *ids,
        "mmsi",
        "seq",
        "side",
        "vessel_label",
        "ts",
        "dt_sec",
        "lat",
        "lon",
        "sog",
        "x_m",
        "y_m",
        "is_start",
        "is_end",
    )


def _get_indexed_pings(
    encounters: DataFrame, tracks: DataFrame, settings: Settings, track: Sequence[str]
) -> DataFrame:
    """Return the pings around each encounter, with ``n_before`` and ``n_in_track``.

    Pings near a time bucket boundary are replicated to the adjacent bucket. Each track is then
    complete in the task that joins it, which avoids reshuffling its pings for every encounter.
    """
    window_sec = settings.window_sec
    bucket_sec = max(2 * window_sec * WINDOWS_PER_BUCKET, 1)
    extra_ping_counts = (
        tracks.filter("NOT leads_second")
        .groupBy("mmsi", time_bucket("t", bucket_sec))
        .count()
    )
    skewed_vessels = extra_ping_counts.filter(f"count > {MAX_EXTRA_PINGS}").select(
        "mmsi"
    )
    target_buckets = sequence(
        time_bucket(f"t - {window_sec}", bucket_sec),
        time_bucket(f"t + {window_sec}", bucket_sec),
    )
    sides = explode_sides(encounters).withColumn(
        "stretch", time_bucket("collision_t", bucket_sec)
    )
    track_window = Window.partitionBy("stretch", *track).orderBy(*TRACK_ORDER)
    running_count, total_count = (
        F.sum("copies").over(track_window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )

    def index_by_bucket(pings: DataFrame) -> DataFrame:
        return (
            prefilter_time_range(
                sides, pings, ["mmsi"], "collision_t", window_sec, window_sec
            )
            .withColumn("stretch", explode(target_buckets))
            .join(sides, ["stretch", "mmsi"])
            .withColumn("dt_sec", expr("t - collision_t"))
            .filter(f"abs(dt_sec) <= {window_sec}")
            .withColumns(
                {"n_before": running_count - col("copies"), "n_in_track": total_count}
            )
        )

    if skewed_vessels.isEmpty():
        return index_by_bucket(tracks)
    skewed_vessels = broadcast_if_small(skewed_vessels)
    unskewed_tracks, skewed_tracks = (
        tracks.join(skewed_vessels, "mmsi", how) for how in ("anti", "semi")
    )
    indexed_by_second = _with_track_offsets(
        get_window_pings(encounters, skewed_tracks, settings), track
    )
    return index_by_bucket(unskewed_tracks).unionByName(
        indexed_by_second, allowMissingColumns=True
    )


def _with_track_offsets(pings: DataFrame, track: Sequence[str]) -> DataFrame:
    """Add the track's total report count, ``n_in_track``, and the ping's offset, ``n_before``.

    Only the first ping of each second enters the track-level window, and its counts are then
    propagated to the others. No window partition holds more than one full second of a skewed vessel.
    """
    second_window = Window.partitionBy(*track, "t")
    track_window = Window.partitionBy(*track, "stays_at")

    def sum_preceding(amount: str, window: WindowSpec) -> Column:
        return F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(amount)

    def get_first_in_second(name: str) -> Column:
        return min_by(name, "n_ahead").over(second_window)

    second_counts = {
        "n_ahead": sum_preceding("copies", second_window.orderBy(*TRACK_ORDER)),
        "n_in_second": F.sum("copies").over(second_window),
    }
    track_counts = {
        "n_before": sum_preceding("n_in_second", track_window.orderBy("t")),
        "n_in_track": F.sum("n_in_second").over(track_window),
    }
    propagated_counts = {
        "n_before": get_first_in_second("n_before") + col("n_ahead"),
        "n_in_track": get_first_in_second("n_in_track"),
    }
    return (
        pings.withColumns(second_counts)
        .withColumn("stays_at", expr("if(n_ahead > 0, t, NULL)"))
        .withColumns(track_counts)
        .withColumns(propagated_counts)
    )


def build_map_frames(
    encounters: DataFrame,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    drawn: DataFrame | None = None,
) -> DataFrame:
    """Return each encounter's marker, track endpoints and map extent in Web Mercator metres.

    Pass the stored ``build_map_tracks`` output, keyed by vessel pair, as ``drawn`` to avoid a
    second join with all tracks.
    """
    location_columns = ("collision_lat", "collision_lon")
    events = encounters.select(*WINDOW_KEY, *location_columns)
    if drawn is None:
        pings = get_window_pings(events, tracks, settings)
    else:
        pings = _get_endpoints_and_bounds(drawn).join(events, list(VESSEL_PAIR))
    endpoints = {
        f"{side}_{endpoint}": f"{agg_func}(struct(t, lat, lon)) FILTER (WHERE side = '{side}')"
        for side in SIDES
        for endpoint, agg_func in (("start", "min"), ("end", "max"))
    }
    # The projection is monotonic, so only the bounding box corners need projecting.
    south, west = (
        f"least(min({coord}), collision_{coord})" for coord in ("lat", "lon")
    )
    north, east = (
        f"greatest(max({coord}), collision_{coord})" for coord in ("lat", "lon")
    )
    corners = {
        "low": f"struct({south} AS lat, {west} AS lon)",
        "high": f"struct({north} AS lat, {east} AS lon)",
    }
    points = {
        "event": "struct(collision_lat AS lat, collision_lon AS lon)",
        **endpoints,
        **corners,
    }
    projected = {}
    for point in points:
        projected[f"{point}_x"] = mercator_x(f"{point}.lon")
        projected[f"{point}_y"] = mercator_y(f"{point}.lat")
    extent = []
    for axis in "xy":
        margin = (
            f"({MAP_MARGIN_FRACTION}D * (high_{axis} - low_{axis}) + {MAP_MARGIN_M})"
        )
        extent += [
            f"low_{axis} - {margin} AS min_{axis}",
            f"high_{axis} + {margin} AS max_{axis}",
        ]
    markers = [f"{point}_{axis}" for point in ("event", *endpoints) for axis in "xy"]
    return (
        pings.groupBy(*VESSEL_PAIR, *location_columns)
        .agg(*(expr(f"{sql} AS {point}") for point, sql in points.items()))
        .withColumns(projected)
        .selectExpr(*VESSEL_PAIR, *markers, *extent)
    )


def _get_endpoints_and_bounds(drawn: DataFrame) -> DataFrame:
    """Return each vessel pair's track endpoints, plus two bounding box corners with a null side."""
    bounds = (
        expr(f"{agg_func}({coord}) AS {agg_func}_{coord}")
        for agg_func in ("min", "max")
        for coord in ("lat", "lon")
    )
    corners = (
        drawn.groupBy(*VESSEL_PAIR)
        .agg(*bounds)
        .selectExpr(
            *VESSEL_PAIR, "stack(2, min_lat, min_lon, max_lat, max_lon) AS (lat, lon)"
        )
    )
    endpoints = drawn.filter("is_start OR is_end").selectExpr(
        *corners.columns, "side", "dt_sec AS t"
    )
    return endpoints.unionByName(corners, allowMissingColumns=True)


def geojson(records: DataFrame, drawn: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Build a GeoJSON FeatureCollection per encounter, for use in a web map or GIS.

    Each has a Point with the encounter's result record and a LineString for each side of ``drawn``,
    the ``build_map_tracks`` output. Lines are downsampled to one position per second to bound size.
    """
    point_sql = "array(collision_lon, collision_lat)"
    points = records.select(
        *ids, _to_geojson_feature("Point", point_sql, records.columns).alias("feature")
    )
    # A GeoJSON LineString requires at least two positions, so a single position is repeated.
    line_sql = "if(size(path) > 1, path.position, array_repeat(path[0].position, 2))"
    vessel_columns = ("side", "mmsi", "vessel_label")
    lines = (
        drawn.groupBy(*ids, *vessel_columns, "ts")
        .agg(expr("min_by(array(lon, lat), seq) AS position"))
        .groupBy(*ids, *vessel_columns)
        .agg(expr("sort_array(collect_list(struct(ts, position))) AS path"))
        .select(
            *ids,
            _to_geojson_feature(
                "LineString", line_sql, (*vessel_columns, "path.ts AS times")
            ).alias("feature"),
        )
    )
    features = array_join(sort_array(collect_list("feature")), ",")
    collection = format_string('{"type":"FeatureCollection","features":[%s]}', features)
    return points.unionByName(lines).groupBy(*ids).agg(collection.alias("geojson"))


def _to_geojson_feature(
    geometry_type: str, coordinates: str, properties: Sequence[str]
) -> Column:
    geometry_sql = (
        f"struct('{geometry_type}' AS type, {coordinates} AS coordinates) AS geometry"
    )
    properties_sql = f"struct({', '.join(properties)}) AS properties"
    feature_sql = f"struct('Feature' AS type, {geometry_sql}, {properties_sql})"
    return to_json(expr(feature_sql), {"timeZone": "UTC"})
