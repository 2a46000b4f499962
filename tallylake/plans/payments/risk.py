"""Predict which new sales are likely to be refunded or charged back.

The model is a scorecard: a base log-odds plus weights for the sale's merchant, payment method and amount band. Each
weight is derived from the feature value's correction rate, smoothed towards the overall rate for small samples.
Training is a single aggregation, the model is a table that scales with the merchants, and unseen values get weight 0.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.numbers import finite_or_null
from tallylake.jobs import job
from tallylake.plans.payments import model
from tallylake.schemas import DOUBLE, LONG, STRING, columns
from tallylake.sources.folders import checkpoint, work_folder
from tallylake.sources.inputs import read_input
from tallylake.tables.versioned import VersionedTable

SCORECARD = columns(feature=STRING, value=STRING, sales=LONG, weight=DOUBLE)
# Smoothing pseudocount: each feature value starts with this many sales at the overall correction rate.
_PRIOR_SALES = 40


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. Amounts are bucketed on a log2 scale."""
    band = F.floor(F.log2(finite_or_null("amount"))).cast("string")
    return {
        "merchant": F.col("merchant_id"),
        "method": F.col("payment_method"),
        "amount_band": band,
    }


def build_labelled_sales(deliveries: DataFrame) -> DataFrame:
    """Return each transaction's first completed delivery, labelled with whether any delivery corrects it."""
    sale = F.when(
        model.is_sale(),
        F.struct("dt", "event_id", "merchant_id", "payment_method", "amount"),
    )
    relevant = model.filter_with_transaction_id(deliveries).filter(
        model.is_sale() | model.is_correction()
    )
    per_transaction = relevant.groupBy(*model.KEY).agg(
        F.min(sale).alias("sale"), F.bool_or(model.is_correction()).alias("corrected")
    )
    return (
        per_transaction.filter("sale IS NOT NULL")
        .select(*model.KEY, "sale.*", "corrected")
        .drop("event_id")
    )


def train_scorecard(sales: DataFrame, root: str) -> None:
    """Fit the scorecard to labelled sales and store it as the next version of the table at `root`."""
    features = _feature_columns()
    values = sales.withColumns(features).unpivot(
        "corrected", list(features), "feature", "value"
    )
    counts = checkpoint(
        values.groupBy("feature", "value").agg(
            F.count("*").alias("sales"), F.count_if("corrected").alias("hits")
        )
    )
    total_sales, total_corrected = (
        counts.filter("feature = 'method'").agg(F.sum("sales"), F.sum("hits")).first()
    )
    overall_rate = ((total_corrected or 0) + 1) / ((total_sales or 0) + 2)
    intercept = math.log(overall_rate / (1 - overall_rate))

    rate = (F.col("hits") + _PRIOR_SALES * overall_rate) / (
        F.col("sales") + _PRIOR_SALES
    )
    weights = (
        counts.filter("value IS NOT NULL")
        .withColumn("weight", F.log(rate / (1 - rate)) - intercept)
        .drop("hits")
    )
    table = VersionedTable.create(sales.sparkSession, root, SCORECARD)
    table.commit(
        "train",
        {"base_log_odds": intercept},
        folders=tuple(table.write_parts(weights, "feature").values()),
    )


def score_sales(sales: DataFrame, root: str) -> DataFrame:
    """Score each sale with the stored scorecard, adding a `risk` column between 0 and 1.

    Each feature's weights are stored in separate files. Spark broadcasts the small ones and otherwise splits skewed
    merchant partitions in the join.
    """
    scorecard = VersionedTable.open(sales.sparkSession, root)
    scored = sales.withColumn(
        "log_odds", F.lit(scorecard.head.properties["base_log_odds"])
    )
    for feature, value in _feature_columns().items():
        weights = scorecard.read_part(feature).select("value", "weight")
        scored = scored.withColumn("value", value).join(weights, "value", "left")
        scored = scored.withColumn(
            "log_odds", F.expr("log_odds + coalesce(weight, 0)")
        ).drop("value", "weight")
    return scored.select(
        *sales.columns, (1 / (1 + F.exp(-F.col("log_odds")))).alias("risk")
    )


@job
def correction_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_scored_day: date = date(2026, 1, 21),
    output: str | None = None,
) -> DataFrame:
    """Train and save a correction risk model on deliveries before `first_scored_day`, and score sales from then on."""
    deliveries = read_input(spark, data_dir, "payment_events")
    root = f"{work_folder(spark, output)}/scorecard"
    train_scorecard(
        build_labelled_sales(deliveries.filter(F.col("dt") < first_scored_day)), root
    )
    return score_sales(
        build_labelled_sales(deliveries).filter(F.col("dt") >= first_scored_day), root
    )
