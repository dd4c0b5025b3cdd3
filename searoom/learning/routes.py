"""Find typical routes by k-means clustering of voyage endpoints."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, expr, lit

from searoom.functions.geo import KM_PER_NM, distance_km, to_equirectangular
from searoom.learning import common
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.store import Store

VOYAGE_KEY = ("mmsi", "voyage_no")
COORDINATES = ("start_x", "start_y", "end_x", "end_y")
# Voyages whose endpoints are closer than this have no meaningful route and are excluded.
MIN_ROUTE_KM = KM_PER_NM


def project_voyage_endpoints(
    voyages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project endpoints to planar km, keeping voyages whose ends are ``MIN_ROUTE_KM`` or more apart."""
    coordinates = (
        value.alias(f"{endpoint}_{axis}")
        for endpoint in ("start", "end")
        for axis, value in to_equirectangular(
            f"{endpoint}_lat", f"{endpoint}_lon", settings.center_lat
        ).items()
    )
    displacement_km = distance_km("start_lat", "start_lon", "end_lat", "end_lon")
    return voyages.filter(displacement_km >= MIN_ROUTE_KM).select(
        *VOYAGE_KEY, *coordinates
    )


def cluster_routes(
    voyages: DataFrame, store: Store, n_routes: int = 12, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each voyage's ``cluster_no`` and ``offset_km``, and write the ``centres`` table."""
    endpoints = materialize(project_voyage_endpoints(voyages, settings), "voyages")
    vectors = endpoints.withColumn("features", array_to_vector(array(*COORDINATES)))
    training_set = common.prepare_training_set(vectors, VOYAGE_KEY)
    if training_set is None:
        assignments = endpoints.withColumn("cluster_no", lit(0))
    else:
        k_means = KMeans(
            k=n_routes, maxIter=100, tol=0.05, seed=1, predictionCol="cluster_no"
        )
        assignments = k_means.fit(training_set).transform(vectors)

    centre_cols = (avg(name).alias(f"centre_{name}") for name in COORDINATES)
    centres = assignments.groupBy("cluster_no").agg(
        *centre_cols, expr("count(*) AS n_voyages")
    )
    # Safe to broadcast: there are at most n_routes centres.
    centres = broadcast(store.replace("centres", centres))
    squared_distance_sql = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in COORDINATES
    )
    return assignments.join(centres, "cluster_no").selectExpr(
        *VOYAGE_KEY, "cluster_no", f"sqrt({squared_distance_sql}) AS offset_km"
    )
