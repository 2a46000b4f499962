"""Tip prediction and feature importance with Spark ML tree models.

Tips correlate with the fare, while tip per mile takes extreme values on very short trips. The model therefore predicts
the tip-to-fare ratio, which is then converted to tip per mile. The trip total includes the tip, so it is excluded from
the features to avoid target leakage.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.numbers import finite_or_null, floor_divide, is_finite
from tallylake.functions.times import seconds_between
from tallylake.jobs import job
from tallylake.operators.sketches import sketch_columns
from tallylake.plans.trips.loading import DROPOFF, PICKUP, read_trips
from tallylake.session import create_small_dataframe
from tallylake.sizing import repartition_small_scan
from tallylake.sources.folders import new_folder_path, work_folder
from tallylake.tables.versioned import VersionedTable

logger = logging.getLogger(__name__)

# Tree models do not accept nulls, so impute a sentinel that a split can separate from the normal value range.
_MISSING_VALUE = -1.0
# Typical fare per mile, used to impute missing or invalid fares.
_FALLBACK_FARE_PER_MILE = 4.0
_RAW_FEATURES = (
    "payment_type",
    "fare_amount",
    "trip_distance",
    "tolls_amount",
    "extra",
    "airport_fee",
    "congestion_surcharge",
    "passenger_count",
    "ratecodeid",
    "vendorid",
    "pulocationid",
    "dolocationid",
)
# Features assumed to drive tipping behaviour. All have low cardinality, so many trips share each combination.
_TIP_MODEL_FEATURES = (
    "payment_type",
    "vendorid",
    "ratecodeid",
    "pickup_hour",
    "pickup_weekday",
    "fare_band",
)
_RANKED_FEATURES = (*_RAW_FEATURES, "pickup_hour", "pickup_weekday", "trip_minutes")


def _feature_columns(names: Sequence[str]) -> dict[str, Column]:
    """Return the given features as non-null double columns, keyed by name with a leading underscore."""
    epoch_hours = floor_divide(F.unix_seconds(PICKUP), 3_600)
    derived_features = {
        "pickup_hour": F.pmod(epoch_hours, 24),
        # The Unix epoch was a Thursday; offset so that Monday is 0.
        "pickup_weekday": F.pmod(floor_divide(epoch_hours, 24) + 3, 7),
        "trip_minutes": seconds_between(PICKUP, DROPOFF) / 60,
        "fare_band": F.floor(2 * F.log2(finite_or_null("fare_amount"))),
    }
    features = {
        name: derived_features.get(name, F.col(name)).cast("double") for name in names
    }
    return {
        f"_{name}": F.coalesce(finite_or_null(column), F.lit(_MISSING_VALUE))
        for name, column in features.items()
    }


def _assemble_features(df: DataFrame, features: Iterable[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _imputed_fare() -> Column:
    valid_fare = F.when(
        is_finite("fare_amount") & (F.col("fare_amount") > 0), F.col("fare_amount")
    )
    return F.coalesce(valid_fare, F.col("trip_distance") * _FALLBACK_FARE_PER_MILE)


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a finite positive distance and a finite non-negative tip, and add `tip_per_mile`."""
    distance = F.col("trip_distance")
    tip = F.col("tip_amount")
    valid_trips = trips.filter(
        is_finite(distance) & (distance > 0) & is_finite(tip) & (tip >= 0)
    )
    return valid_trips.withColumn("tip_per_mile", tip / distance)


def train_tip_model(valid_trips: DataFrame, path: str) -> None:
    """Fit and save the tip model. Requires at least one valid trip. The tip-to-fare ratio is capped at 1.

    Trips are pre-aggregated to a mean label per feature combination. Weighting these rows by trip count gives the same
    tree as fitting the individual trips, with a single scan instead of one per tree level.
    """
    features = _feature_columns(_TIP_MODEL_FEATURES)
    tip_ratio = F.least(F.col("tip_amount") / _imputed_fare(), F.lit(1.0))
    aggregated = (
        valid_trips.withColumns(features)
        .groupBy(*features)
        .agg(F.avg(tip_ratio).alias("label"), F.count("*").alias("trips"))
    )
    tree = DecisionTreeRegressor(
        maxDepth=4,
        weightCol="trips",
        minWeightFractionPerNode=0.002,
        predictionCol="tip_share",
        seed=1,
    )
    tree.fit(_assemble_features(aggregated, features)).save(path)


def predict_tips(valid_trips: DataFrame, path: str) -> DataFrame:
    """Score trips with the saved model, adding a finite `predicted_tip_per_mile` column."""
    features = _feature_columns(_TIP_MODEL_FEATURES)
    scored = DecisionTreeRegressionModel.load(path).transform(
        _assemble_features(valid_trips.withColumns(features), features)
    )
    prediction = F.coalesce(
        finite_or_null(F.col("tip_share") * _imputed_fare() / F.col("trip_distance")),
        F.lit(0.0),
    )
    return scored.select(
        *valid_trips.columns, prediction.alias("predicted_tip_per_mile")
    )


def compute_prediction_errors(scored: DataFrame, baseline: float) -> DataFrame:
    """Return one row with the mean absolute errors of the model and of a constant `baseline` prediction."""
    actual = F.col("tip_per_mile")
    return scored.agg(
        F.count("*").alias("trips"),
        F.avg(F.abs(actual - F.col("predicted_tip_per_mile"))).alias("model_error"),
        F.avg(F.abs(actual - baseline)).alias("baseline_error"),
    )


def rank_tip_features(valid_trips: DataFrame) -> list[tuple[str, float]]:
    """Return random forest feature importances (shares of explained variance) for the tip, in descending order.

    The label is log-transformed so that outliers do not dominate the ranking.
    """
    if valid_trips.isEmpty():
        return [(name, 0.0) for name in sorted(_RANKED_FEATURES)]
    features = _feature_columns(_RANKED_FEATURES)
    train_df = _assemble_features(
        valid_trips.withColumns({**features, "label": F.log1p("tip_amount")}), features
    )
    forest = RandomForestRegressor(
        numTrees=12,
        maxDepth=6,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.7",
        seed=1,
    )
    importances = zip(
        _RANKED_FEATURES, map(float, forest.fit(train_df).featureImportances.toArray())
    )
    return sorted(importances, key=lambda item: (-item[1], item[0]))


@job
def tip_per_mile_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a tip-per-mile model on earlier months, save it, and score the held-out latest month.

    The errors of the model and of a training-median baseline are logged and written to the `tip_model_errors` table.
    """
    root = work_folder(spark, output)
    trips = read_trips(spark, data_dir)
    is_latest = F.col("source_month") == F.lit(
        trips.agg(F.max("source_month")).first()[0]
    )
    train_df = filter_usable_trips(trips.filter(~is_latest))
    test_df = filter_usable_trips(trips.filter(is_latest))

    median = sketch_columns(train_df, ["tip_per_mile"]).first().p50
    model_path = None
    if median is None:
        scored = test_df.withColumn("predicted_tip_per_mile", F.lit(0.0))
    else:
        train_tip_model(train_df, model_path := new_folder_path(root, "tip_model"))
        scored = predict_tips(test_df, model_path)

    metrics = compute_prediction_errors(scored, median or 0.0).withColumn(
        "model_path", F.lit(model_path).cast("string")
    )
    logger.info(
        "%s",
        VersionedTable.create_as(metrics, f"{root}/tip_model_errors").read().first(),
    )
    return scored.select(
        "vendorid",
        PICKUP,
        "payment_type",
        "trip_distance",
        "fare_amount",
        "tip_per_mile",
        "predicted_tip_per_mile",
    )


@job
def tip_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trip features by their importance in a random forest that predicts the tip."""
    importances = rank_tip_features(
        filter_usable_trips(repartition_small_scan(read_trips(spark, data_dir)))
    )
    ranked = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(importances, start=1)
    ]
    return create_small_dataframe(
        spark, ranked, "feature string, importance double, importance_rank int"
    )
