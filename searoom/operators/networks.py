"""Graph analysis of encounters: vessel groups, hotspot regions and vessel centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from searoom.functions.clock import time_bucket_start
from searoom.functions.geo import grid_cell
from searoom.operators.graphs import connected_components, page_rank
from searoom.operators.joins import add_column_suffix
from searoom.operators.traffic import CELL_KEY
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize

SLOT_SEC = 600
# Encodes a cell as a single integer that sorts by grid_x, then grid_y.
_CELL_ID_SQL = "shiftleft(bigint(grid_x), 32) + grid_y"


def find_vessel_groups(pairs: DataFrame, min_vessels: int = 3) -> DataFrame:
    """Return the vessels in each connected component of close pairs, per ten-minute slot."""
    edges = materialize(
        pairs.select(
            time_bucket_start("collision_t", SLOT_SEC).alias("graph"),
            expr("bigint(mmsi_a) AS src"),
            expr("bigint(mmsi_b) AS dst"),
        ).distinct(),
        "links",
    )
    components = connected_components(edges)
    groups = (
        components.groupBy("graph", "component")
        .agg(expr("string(min(node)) AS group_mmsi"), expr("count(*) AS group_size"))
        .filter(col("group_size") >= min_vessels)
    )
    degrees = (
        edges.selectExpr("graph", "explode(array(src, dst)) AS node")
        .groupBy("graph", "node")
        .agg(expr("count(*) AS n_partners"))
    )
    return (
        components.join(degrees, ["graph", "node"])
        .join(groups, ["graph", "component"])
        .selectExpr(
            "timestamp_seconds(graph) AS slot_start",
            "string(node) AS mmsi",
            "group_mmsi",
            "group_size",
            "n_partners",
        )
    )


def join_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Join each cell (``*_a``) to itself and its up to eight adjacent cells (``*_b``)."""
    return (
        add_column_suffix(cells, "a")
        .selectExpr("*", "explode(sequence(grid_x_a - 1, grid_x_a + 1)) AS grid_x_b")
        .selectExpr("*", "explode(sequence(grid_y_a - 1, grid_y_a + 1)) AS grid_y_b")
        .join(add_column_suffix(cells, "b"), ["grid_x_b", "grid_y_b"])
    )


def with_region(cells: DataFrame, edge_condition: str = "true") -> DataFrame:
    """Add ``region``, the connected component ID of adjacent cells that meet ``edge_condition``.

    ``edge_condition`` is a SQL predicate on the output of ``join_adjacent_cells``. ``cells`` is
    read several times.
    """
    nodes = cells.selectExpr("*", f"{_CELL_ID_SQL} AS node")
    edges = (
        join_adjacent_cells(nodes)
        .filter(f"node_a = node_b OR (node_a < node_b AND ({edge_condition}))")
        .selectExpr("0L AS graph", "node_a AS src", "node_b AS dst")
    )
    regions = connected_components(materialize(edges, "touching"))
    return nodes.join(regions.selectExpr("node", "component AS region"), "node").drop(
        "node"
    )


def find_hotspots(encounters: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cells with at least the mean encounter count, and the regions they form."""
    cells = materialize(
        encounters.withColumns(
            grid_cell("collision_lat", "collision_lon", settings.grid_deg)
        )
        .groupBy(*CELL_KEY)
        .agg(expr("count(*) AS n_encounters")),
        "cells",
    )
    n_cells, total_encounters = cells.selectExpr(
        "count(*)", "coalesce(sum(n_encounters), 0)"
    ).first()
    hotspots = with_region(
        cells.filter(col("n_encounters") * n_cells >= total_encounters)
    )
    regions = hotspots.groupBy("region").agg(
        F.min(struct(*CELL_KEY)).alias("corner"),
        expr("count(*) AS region_cells"),
        expr("sum(n_encounters) AS region_encounters"),
    )
    return hotspots.join(regions, "region").selectExpr(
        *CELL_KEY,
        "n_encounters",
        "corner.grid_x AS region_x",
        "corner.grid_y AS region_y",
        "region_cells",
        "region_encounters",
    )


def centrality(encounters: DataFrame) -> DataFrame:
    """Compute each vessel's degree and PageRank in the encounter graph."""
    edges = materialize(
        encounters.selectExpr("mmsi_a AS src", "mmsi_b AS dst"), "links"
    )
    return page_rank(edges).toDF("mmsi", "n_partners", "centrality")
