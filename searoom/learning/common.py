"""Shared helpers for reproducible training data and model persistence."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from searoom.sources.store import Store

# Train/test cutoff: models are trained on data before this date and tested on the rest.
FIRST_TEST_DAY = date(2021, 12, 22)
# Higher speeds are either the "not available" sentinel or NaN.
MAX_VALID_KNOTS = 100
# Sentinel for missing features; valid feature values are non-negative.
MISSING_VALUE = -1.0

_ROWS_PER_TRAINING_PARTITION = 200_000
# Fixed so that seeded models do not depend on the cluster's core count.
_MIN_TRAINING_PARTITIONS = 8


def valid_speed() -> Column:
    """Return ``sog``, or null if it is invalid. The ping's position remains usable."""
    return when(col("sog") <= MAX_VALID_KNOTS, col("sog"))


def build_feature_vector(features: Mapping[str, str]) -> Column:
    """Build a vector from SQL expressions, rounded to six decimals to remove summation-order noise."""
    values = ", ".join(
        f"nvl(round(double({sql}), 6), {MISSING_VALUE}D)" for sql in features.values()
    )
    return array_to_vector(expr(f"array({values})"))


def prepare_training_set(df: DataFrame, key_cols: Sequence[str]) -> DataFrame | None:
    """Repartition and sort by key for reproducible seeded sampling, or return None if empty."""
    n_rows = df.count()
    if not n_rows:
        return None
    n_partitions = max(_MIN_TRAINING_PARTITIONS, n_rows // _ROWS_PER_TRAINING_PARTITION)
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)


def save_model(store: Store, model: Model) -> None:
    with store.new_folder("model") as folder:
        model.save(folder)


def load_model(store: Store, model_cls: type[Model]) -> Model | None:
    """Load the stored model, or return None if no model has been trained."""
    return model_cls.load(*store.folders("model")) if "model" in store else None
