"""Random forest collision classifier trained on labelled vessel encounters."""

import logging
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, unix_seconds, when

from searoom.functions.clock import day_start_epoch
from searoom.functions.geo import distance_km
from searoom.learning import common
from searoom.operators import windows
from searoom.operators.pairing import VESSEL_PAIR
from searoom.operators.windows import PHASES, SIDES, WINDOW_KEY, centroid_columns
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.store import Store

log = logging.getLogger(__name__)

CASE_KEY = (*VESSEL_PAIR, "event_time")

_VESSEL_FEATURES = {
    "span_km": "SIDE_span_km",
    "way_in_km": "SIDE_way_in_km",
    "way_out_km": "SIDE_way_out_km",
    **{f"{phase}_knots": f"SIDE_{phase}_sog" for phase in PHASES},
    "speed_kept": "try_divide(nvl(SIDE_post_sog, 0), SIDE_pre_sog)",
    "pings_kept": "try_divide(SIDE_post_n, SIDE_pre_n)",
}
# Vessel order within a pair is arbitrary, so use the min and max of each per-vessel feature.
FEATURES = {
    **{f"{phase}_dist_km": f"{phase}_dist_km" for phase in PHASES},
    "parting": "try_divide(post_dist_km, pre_dist_km)",
    **{
        f"{func}_{name}": f"{func}({sql.replace('SIDE', 'a')}, {sql.replace('SIDE', 'b')})"
        for name, sql in _VESSEL_FEATURES.items()
        for func in ("least", "greatest")
    },
}


def labelled_cases(
    verdicts_df: DataFrame, first_test_day: date = common.FIRST_TEST_DAY
) -> DataFrame:
    """Return one row per encounter with ``data_split`` and its latest ``is_collision`` label."""
    latest_verdict = "max_by(verdict, struct(reviewed_at, review_id)) FILTER (WHERE verdict IS NOT NULL)"
    split_sql = f"""CASE
        WHEN is_collision IS NULL THEN 'unlabelled'
        WHEN unix_seconds(event_time) < {day_start_epoch(first_test_day)} THEN 'train'
        ELSE 'test'
    END"""
    return (
        verdicts_df.groupBy(
            expr("least(trim(mmsi_a), trim(mmsi_b)) AS mmsi_a"),
            expr("greatest(trim(mmsi_a), trim(mmsi_b)) AS mmsi_b"),
            "event_time",
        )
        .agg(expr(f"{latest_verdict} = 'collision' AS is_collision"))
        .selectExpr(*CASE_KEY, f"{split_sql} AS data_split", "is_collision")
    )


def compute_tier_agreement(
    cases_df: DataFrame, validated_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count labelled encounters and confirmed collisions per rule-based tier.

    A case is "not_found" unless its pair's closest encounter falls within the case's time window.
    """
    is_same_encounter = expr(
        f"abs(collision_t - unix_seconds(event_time)) <= {settings.window_sec}"
    )
    tier_counts_df = (
        cases_df.filter("is_collision IS NOT NULL")
        .join(validated_df.select(*WINDOW_KEY, "tier"), list(VESSEL_PAIR), "left")
        .groupBy(
            when(is_same_encounter, col("tier")).otherwise("not_found").alias("tier")
        )
        .agg(
            expr("count(*) AS n_cases"), expr("count_if(is_collision) AS n_collisions")
        )
    )
    # The unpartitioned window is safe because it covers at most five rows.
    return tier_counts_df.selectExpr(
        "*",
        "n_collisions / n_cases AS collision_rate",
        "try_divide(n_collisions, sum(n_collisions) OVER ()) AS share_of_collisions",
    )


def with_features(
    cases_df: DataFrame, tracks_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``features`` vector, computed only from both vessels' pings in the case's window."""
    timed_cases_df = cases_df.withColumn("collision_t", unix_seconds("event_time"))
    encounters_df = timed_cases_df.select(*WINDOW_KEY).distinct()
    clean_tracks_df = tracks_df.withColumn("sog", common.valid_speed())
    sums_df = windows.compute_window_sums(encounters_df, clean_tracks_df, settings)
    leg_distances = {
        f"{side}_{leg}_km": distance_km(
            *centroid_columns(side, start), *centroid_columns(side, end)
        )
        for side in SIDES
        for leg, start, end in (("way_in", "pre", "near"), ("way_out", "near", "post"))
    }
    return (
        timed_cases_df.join(
            windows.pivot_sides(sums_df, WINDOW_KEY), list(WINDOW_KEY), "left"
        )
        .withColumns(windows.centroid_distances() | leg_distances)
        .select(
            *cases_df.columns, common.build_feature_vector(FEATURES).alias("features")
        )
    )


def fit(features_df: DataFrame) -> RandomForestClassificationModel | None:
    """Fit the classifier on the training split, or return None if the split is empty."""
    train_df = features_df.filter("data_split = 'train'").withColumn(
        "label", expr("int(is_collision)")
    )
    train_df = common.prepare_training_set(train_df, CASE_KEY)
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=6, minInstancesPerNode=2, seed=1
    )
    return None if train_df is None else classifier.fit(train_df)


def predict(
    features_df: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Replace ``features`` with ``collision_probability``, which is 0.5 if ``model`` is None."""
    passthrough_cols = features_df.drop("features").columns
    if model is None:
        return features_df.select(
            *passthrough_cols, lit(0.5).alias("collision_probability")
        )
    # A model trained without any collisions has no positive-class probability.
    probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    return model.transform(features_df).select(
        *passthrough_cols, probability.alias("collision_probability")
    )


def train_and_score(
    verdicts_df: DataFrame, tracks_df: DataFrame, store: Store
) -> DataFrame:
    """Fit and save the model, score every case, and record the ROC AUC on the test split."""
    features_df = materialize(
        with_features(labelled_cases(verdicts_df), tracks_df), "cases"
    )
    model = fit(features_df)
    with store.transaction():
        if model is not None:
            common.save_model(store, model)
        scored_df = store.replace("scores", predict(features_df, model))
        store.notes["test_auc"] = _area_under_roc(
            scored_df.filter("data_split = 'test'")
        )
    log.info("area under the ROC curve on the test cases: %s", store.notes["test_auc"])
    return scored_df


def score_with_stored_model(
    cases_df: DataFrame, tracks_df: DataFrame, store: Store
) -> DataFrame:
    """Score new encounters (``mmsi_a``, ``mmsi_b``, ``event_time``) without retraining."""
    model = common.load_model(store, RandomForestClassificationModel)
    return predict(with_features(cases_df, tracks_df), model)


def _area_under_roc(scored_df: DataFrame) -> float | None:
    if scored_df.select("is_collision").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="collision_probability")
    return evaluator.evaluate(
        scored_df.withColumn("label", expr("double(is_collision)"))
    )
