"""Random forest that predicts ship type from motion features, for vessels that report no type."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from searoom.functions.clock import DAY, HOUR
from searoom.functions.text import UNDEFINED_CLASS, ship_class
from searoom.learning import common
from searoom.operators import legs
from searoom.operators.sequences import with_local_windows
from searoom.operators.tracks import GAP_SEC, track_points
from searoom.sources.scratch import materialize
from searoom.sources.store import Store

log = logging.getLogger(__name__)

# Aggregates over a vessel's track points. Fractions below fixed thresholds are used instead of
# quantiles, because they allow partial aggregation before the shuffle.
FEATURES = {
    "points": "count(*)",
    "mean_knots": "avg(sog)",
    "knots_spread": "stddev_pop(sog)",
    "top_knots": "max(sog)",
    **{
        f"under_{knots}_knots": f"avg(int(sog < {knots}))"
        for knots in (3, 5, 7, 10, 14, 18, 25)
    },
    "interval_sec": "avg(next_sec) FILTER (WHERE is_steady)",
    "breaks": "avg(int(NOT is_steady))",
    "detour": "avg(1 - try_divide(bridge_km, prev_km + next_km)) FILTER (WHERE is_steady)",
    "turns": "avg(int(bridge_km < 0.98 * (prev_km + next_km))) FILTER (WHERE is_steady)",
    "by_day": f"avg(int(pmod(t, {DAY}) BETWEEN {6 * HOUR} AND {16 * HOUR}))",
    "days_active": f"(max(t) - min(t)) / {DAY}",
    "north": "avg(lat) + 90",
    "east": "avg(lon) + 180",
    "north_spread": "stddev_pop(lat)",
    "east_spread": "stddev_pop(lon)",
}


def build_vessel_features(tracks: DataFrame) -> DataFrame:
    """Return each vessel's ``features``, most frequent ``reported_type`` and ``data_split``."""
    lag_lead_exprs = {
        f"{prefix}_{name}": f"{window_fn}({name}) OVER ({{track}})"
        for prefix, window_fn in (("prev", "lag"), ("next", "lead"))
        for name in legs.FIX_COLUMNS
    }
    points = track_points(tracks).withColumn("sog", common.valid_speed())
    motion_features = (
        legs.with_legs(with_local_windows(points, GAP_SEC, GAP_SEC, lag_lead_exprs))
        .selectExpr(
            "*",
            f"(prev_sec <= {GAP_SEC} AND next_sec <= {GAP_SEC}) IS TRUE AS is_steady",
        )
        .groupBy("mmsi")
        .agg(common.build_feature_vector(FEATURES).alias("features"))
    )
    reported_types = (
        tracks.groupBy("mmsi", ship_class("ship_type").alias("kind"))
        .agg(F.sum("copies").alias("n"))
        .filter(col("kind") != UNDEFINED_CLASS)
        .groupBy("mmsi")
        .agg(expr("min_by(kind, struct(-n, kind)) AS reported_type"))
    )
    split_sql = """CASE
        WHEN reported_type IS NULL THEN 'unlabelled'
        WHEN right(mmsi, 1) IN ('0', '1') THEN 'test'
        ELSE 'train'
    END"""
    return motion_features.join(reported_types, "mmsi", "left").withColumn(
        "data_split", expr(split_sql)
    )


def fit(vessels: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the training split, or return None if that split is empty."""
    training_set = common.prepare_training_set(
        vessels.filter("data_split = 'train'"), ["mmsi"]
    )
    stages = [
        StringIndexer(inputCol="reported_type", outputCol="label"),
        RandomForestClassifier(numTrees=40, maxDepth=9, seed=1),
    ]
    return None if training_set is None else Pipeline(stages=stages).fit(training_set)


def predict(vessels: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace ``features`` with ``predicted_type``, which is null if ``model`` is None."""
    passthrough_cols = vessels.drop("features").columns
    if model is None:
        return vessels.selectExpr(*passthrough_cols, "string(NULL) AS predicted_type")
    indexer, forest = model.stages
    predicted_type = get(
        lit(list(indexer.labelsArray[0])), col("prediction").cast("int")
    )
    return forest.transform(vessels).select(
        *passthrough_cols, predicted_type.alias("predicted_type")
    )


def train_and_predict(tracks: DataFrame, store: Store) -> DataFrame:
    """Fit and save the model, predict every vessel's type, and record the test accuracy."""
    vessels = materialize(build_vessel_features(tracks), "vessels")
    model = fit(vessels)
    with store.transaction():
        if model is not None:
            common.save_model(store, model)
        predictions = store.replace("predictions", predict(vessels, model))
        accuracy_sql = "avg(int(predicted_type = reported_type)) FILTER (WHERE data_split = 'test')"
        store.notes["test_accuracy"] = predictions.selectExpr(accuracy_sql).first()[0]
    log.info("accuracy on the test vessels: %s", store.notes["test_accuracy"])
    return predictions
