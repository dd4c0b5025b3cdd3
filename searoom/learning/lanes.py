"""Learn the network of shipping lanes and junctions from the movements of vessels under way.

Distinct vessels are counted per grid cell and axis (course modulo 180 degrees). A *flow* is a cell
and axis whose counts, both ahead and astern, are well above the global mean and exceed those of
neighbouring axes. Aggregating along the axis fills gaps in sparse lanes and suppresses isolated
hotspots.

A *lane* is a connected component of flows in adjacent cells with similar axes. Lanes may bend, and
stay separate where they cross. A *junction* is a connected group of cells shared by two lanes.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    dense_rank,
    explode,
    expr,
    floor,
    hypot,
    lag,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from searoom.functions.geo import distance_km, to_equirectangular
from searoom.operators.graphs import connected_components
from searoom.operators.networks import join_adjacent_cells
from searoom.operators.traffic import CELL_KEY
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.store import Store

# Axes are binned into sectors with 50% overlap, so that no flow is split by a bin boundary.
_SECTORS = 18
_STEP_DEG = 180 / _SECTORS
_CELL_ID_SQL = f"(grid_x * {2**24}L + grid_y)"
# Doubling the angles makes axes of 1 and 179 degrees average to 0.
_MEAN_AXIS_SQL = (
    "pmod(degrees(atan2(sum(sin(radians(2 * axis_deg))) {0}, sum(cos(radians(2 * axis_deg))) {0}))"
    " / 2 + 180, 180)"
)


@dataclass(frozen=True)
class LaneRules:
    """Grid resolution and thresholds for lane detection."""

    cell_km: float = 2.0
    # Aggregation distance ahead and astern of a cell; also the spacing of centre line points.
    look_km: float = 12.0
    # Minimum vessels per cell for a flow: absolute, and as a multiple of the mean over all axes.
    min_vessels: float = 1.5
    min_traffic: float = 3.0
    # Minimum ratio of a flow's vessel count to that of at least one axis 20 or 30 degrees off.
    min_contrast: float = 2.2
    # Shorter connected components are discarded as noise.
    min_length_km: float = 30.0
    # Maximum angle to a lane's axis at which a course still counts as following the lane.
    max_deviation_deg: float = 25.0


def build_network_cells(
    moves: DataFrame, rules: LaneRules = LaneRules(), settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per ``lane`` and cell, with its ``axis_deg`` and ``junctions``.

    Lanes and junctions are named after their westernmost cells. Once vessels are counted, the size
    of every downstream DataFrame is bounded by the sea area.
    """
    sector_counts = materialize(
        _count_vessels_by_sector(moves, rules, settings), "votes"
    )
    lanes = materialize(
        _build_lanes(materialize(_detect_flows(sector_counts, rules), "flows"), rules),
        "lanes",
    )
    by_lane_cell = _find_junctions(lanes).groupBy("lane", *CELL_KEY)
    junctions = by_lane_cell.agg(
        sort_array(collect_list("junction")).alias("junctions")
    )
    return lanes.join(junctions, ["lane", *CELL_KEY], "left").withColumns(
        _cell_centre(rules, settings)
    )


def learn_network(
    moves: DataFrame,
    store: Store,
    rules: LaneRules = LaneRules(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the network's ``cells``, ``links`` and ``elements`` tables, and return the elements.

    Lane rows have endpoints, length, width and a WKT ``centre_line``. Junction rows have a
    location. ``joins`` lists the lanes of a junction, or the junctions of a lane.
    """
    with store.transaction():
        cells = store.replace("cells", build_network_cells(moves, rules, settings))
        junction_cells = cells.withColumn("junction", explode("junctions"))
        links = store.replace(
            "links", junction_cells.select("junction", "lane").distinct()
        )
        element_cells = cells.selectExpr(
            "*", "lane AS element", "'lane' AS kind"
        ).union(junction_cells.withColumn("kind", lit("junction")))
        elements = element_cells.groupBy("element", "kind").agg(
            count_distinct(*CELL_KEY).alias("n_cells"),
            expr("avg(lat) AS lat"),
            expr("avg(lon) AS lon"),
            (F.sum("n_vessels") / count_distinct(*CELL_KEY)).alias("vessels_per_cell"),
        )
        link_summary = (
            links.selectExpr(
                "stack(2, junction, lane, lane, junction) AS (element, other)"
            )
            .groupBy("element")
            .agg(
                expr("count(*) AS n_links"),
                expr("array_join(sort_array(collect_list(other)), ',') AS joins"),
            )
        )
        for attributes in (_build_lane_geometries(cells, rules), link_summary):
            elements = elements.join(attributes, "element", "left")
        return store.replace("elements", elements.fillna(0, "n_links"))


def classify_encounter_setting(
    encounters: DataFrame,
    cells: DataFrame,
    rules: LaneRules = LaneRules(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add the network ``element`` that contains each encounter, and classify its ``setting``.

    The setting is "lane_pass" if both courses follow the same lane, otherwise "junction",
    "in_lane" or "off_route". Requires ``course_a`` and ``course_b``; a null course matches no lane.
    """
    both_follow_sql = " AND ".join(
        f"abs(cos(radians(course_{side} - l.axis_deg))) >= cos(radians({rules.max_deviation_deg}))"
        for side in "ab"
    )
    setting_sql = """CASE
        WHEN followed IS NOT NULL THEN 'lane_pass'
        WHEN junction IS NOT NULL THEN 'junction'
        WHEN lanes IS NOT NULL THEN 'in_lane'
        ELSE 'off_route'
    END"""
    lanes = expr("sort_array(collect_list(struct(lane, axis_deg))) AS lanes")
    junction = expr("min(junctions[0]) AS junction")
    return (
        encounters.withColumns(
            _grid_cell_columns("collision_lat", "collision_lon", rules, settings)
        )
        .join(cells.groupBy(*CELL_KEY).agg(lanes, junction), list(CELL_KEY), "left")
        .withColumn(
            "followed", expr(f"get(filter(lanes, l -> {both_follow_sql}), 0).lane")
        )
        .selectExpr(
            *encounters.columns,
            "coalesce(followed, junction, lanes[0].lane) AS element",
            f"{setting_sql} AS setting",
        )
    )


def _grid_cell_columns(
    lat: str, lon: str, rules: LaneRules, settings: Settings
) -> dict[str, Column]:
    projected = to_equirectangular(lat, lon, settings.center_lat)
    return {
        f"grid_{axis}": floor(km / rules.cell_km).cast("int")
        for axis, km in projected.items()
    }


def _cell_centre(rules: LaneRules, settings: Settings) -> dict[str, Column]:
    km_per_degree = to_equirectangular(1, 1, settings.center_lat)
    return {
        name: (col(f"grid_{axis}") + 0.5) * rules.cell_km / km_per_degree[axis]
        for name, axis in (("lat", "y"), ("lon", "x"))
    }


def _count_vessels_by_sector(
    moves: DataFrame, rules: LaneRules, settings: Settings
) -> DataFrame:
    """Count distinct vessels per cell and ``sector`` (axis: ``sector * _STEP_DEG`` from north)."""
    course_bin_sql = f"int(course / {_STEP_DEG}D)"
    return (
        moves.filter(col("knots") >= settings.sail_on_knots)
        .withColumns(_grid_cell_columns("lat", "lon", rules, settings))
        .selectExpr(
            *CELL_KEY,
            "mmsi",
            f"explode(array({course_bin_sql}, {course_bin_sql} + 1)) AS step",
        )
        .groupBy(*CELL_KEY, expr(f"step % {_SECTORS} AS sector"))
        .agg(count_distinct("mmsi").alias("n_vessels"))
    )


def _detect_flows(sector_counts: DataFrame, rules: LaneRules) -> DataFrame:
    """Return the (cell, sector) pairs that qualify as flows, with their own ``n_vessels``."""
    total_count, n_cells = sector_counts.agg(
        F.sum("n_vessels"), count_distinct(*CELL_KEY)
    ).first()
    mean_count = total_count / n_cells / _SECTORS if n_cells else 0
    min_support = max(rules.min_vessels, rules.min_traffic * mean_count)
    radius_cells = math.ceil(rules.look_km / rules.cell_km)
    shifted_cell_exprs = [
        f"int(grid_{axis} + round(step * {trig_fn}(radians(sector * {_STEP_DEG}D)))) AS grid_{axis}"
        for axis, trig_fn in (("x", "sin"), ("y", "cos"))
    ]
    # Cap each cell's contribution at twice the threshold, so that one busy cell cannot dominate.
    ahead_sql, astern_sql = (
        f"sum(if(step {op} 0, least(n_vessels, {2 * min_support}D), 0)) / {radius_cells + 1}"
        for op in ("<=", ">=")
    )
    candidates = (
        sector_counts.selectExpr(
            "*", f"explode(sequence({-radius_cells}, {radius_cells})) AS step"
        )
        .selectExpr(*shifted_cell_exprs, "sector", "step", "n_vessels")
        .groupBy(*CELL_KEY, "sector")
        .agg(
            expr("sum(if(step = 0, n_vessels, 0)) AS n_vessels"),
            expr("sum(n_vessels) AS along"),
            expr(f"sqrt({ahead_sql} * {astern_sql}) AS support"),
        )
    )
    axis_counts = collect_list(struct("sector", "along")).over(
        Window.partitionBy(*CELL_KEY)
    )
    neighbour_count_sql = f"ifnull(axes[pmod(sector + turn, {_SECTORS})], 0)"
    return (
        candidates.withColumn("axes", map_from_entries(axis_counts))
        .filter(f"support >= {min_support}D")
        .filter(f"forall(array(-2, -1, 1, 2), turn -> along >= {neighbour_count_sql})")
        .filter(
            f"exists(array(-3, -2, 2, 3), turn -> along >= {rules.min_contrast}D * {neighbour_count_sql})"
        )
        .select(*CELL_KEY, "sector", "n_vessels")
    )


def _build_lanes(flows: DataFrame, rules: LaneRules) -> DataFrame:
    """Return the cells of each sufficiently long connected component, labelled by ``lane``."""
    nodes = flows.selectExpr("*", f"{_CELL_ID_SQL} * {_SECTORS} + sector AS node")
    aligned_pairs = join_adjacent_cells(nodes).filter(
        f"pmod(sector_a - sector_b, {_SECTORS}) <= 1"
    )
    edges = aligned_pairs.selectExpr("0L AS graph", "node_a AS src", "node_b AS dst")
    component_window = Window.partitionBy("component")
    lane_id = min_by(concat_ws(":", lit("lane"), *CELL_KEY, "sector"), "node").over(
        component_window
    )
    extent = hypot(
        *(
            F.max(axis).over(component_window) - F.min(axis).over(component_window)
            for axis in CELL_KEY
        )
    )
    return (
        nodes.join(connected_components(materialize(edges, "edges")), "node")
        .withColumns({"lane": lane_id, "km": extent * rules.cell_km})
        .filter(col("km") >= rules.min_length_km)
        .withColumn("axis_deg", col("sector") * _STEP_DEG)
        .groupBy("lane", *CELL_KEY)
        .agg(
            F.max("n_vessels").alias("n_vessels"),
            expr(f"{_MEAN_AXIS_SQL.format('')} AS axis_deg"),
        )
    )


def _find_junctions(lanes: DataFrame) -> DataFrame:
    """Return the cells of each ``junction``, with one row per cell and ``lane``."""
    shared_cells = (
        lanes.join(lanes.select(*CELL_KEY, col("lane").alias("other")), list(CELL_KEY))
        .filter("lane < other")
        .selectExpr(
            *CELL_KEY,
            "lane",
            "other",
            "xxhash64(lane, other) graph",
            f"{_CELL_ID_SQL} node",
        )
    )
    edges = join_adjacent_cells(shared_cells).filter("graph_a = graph_b")
    edges = edges.selectExpr("graph_a AS graph", "node_a AS src", "node_b AS dst")
    component_window = Window.partitionBy("graph", "component")
    corner_cell = min_by(concat_ws(":", *CELL_KEY), "node").over(component_window)
    lane_pair_rank = dense_rank().over(
        Window.partitionBy("corner").orderBy("lane", "other")
    )
    return (
        shared_cells.join(
            connected_components(materialize(edges, "edges")), ["graph", "node"]
        )
        .withColumn("corner", corner_cell)
        .withColumn(
            "junction", concat_ws(":", lit("junction"), "corner", lane_pair_rank)
        )
        .selectExpr(*CELL_KEY, "junction", "explode(array(lane, other)) AS lane")
    )


def _build_lane_geometries(cells: DataFrame, rules: LaneRules) -> DataFrame:
    """Build each lane's centre line from the centroids of segments along its mean axis."""
    projection_sql = (
        "grid_x * sin(radians(mean_axis)) + grid_y * cos(radians(mean_axis))"
    )
    lane_window = Window.partitionBy("lane")
    km_from_start, km_to_end = (
        F.abs(col("km") - agg_fn("km").over(lane_window)) for agg_fn in (F.min, F.max)
    )
    # The outermost cells form their own segments, so that the line reaches the lane's endpoints.
    segment = (
        when(km_from_start < rules.cell_km, -math.inf)
        .when(km_to_end < rules.cell_km, math.inf)
        .otherwise(floor(km_from_start / rules.look_km))
    )
    centroid_cols = (F.round(avg(name), 5).alias(name) for name in ("lat", "lon"))
    ordered_window = lane_window.orderBy("stretch")
    length_km = F.sum(distance_km("prev_lat", "prev_lon", "lat", "lon"))
    points_sql = "transform(sort_array(collect_list((stretch, lon, lat))), p -> p.lon || ' ' || p.lat)"
    return (
        cells.withColumn(
            "mean_axis", expr(_MEAN_AXIS_SQL.format("OVER (PARTITION BY lane)"))
        )
        .withColumn("km", expr(projection_sql) * rules.cell_km)
        .withColumn("stretch", segment)
        .groupBy("lane", "mean_axis", "stretch")
        .agg(expr("count(*) AS n"), *centroid_cols)
        .withColumns(
            {f"prev_{name}": lag(name).over(ordered_window) for name in ("lat", "lon")}
        )
        .groupBy(col("lane").alias("element"), col("mean_axis").alias("axis_deg"))
        .agg(
            length_km.alias("length_km"),
            try_divide(F.sum("n") * rules.cell_km**2, length_km).alias("width_km"),
            *(
                agg_fn(name, "stretch").alias(f"{endpoint}_{name}")
                for endpoint, agg_fn in (("start", min_by), ("end", max_by))
                for name in ("lat", "lon")
            ),
            expr(
                f"'LINESTRING (' || array_join({points_sql}, ', ') || ')' AS centre_line"
            ),
        )
    )
