"""Data quality checks and audit samples for the payment tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.money import sum_amounts
from tallylake.functions.times import seconds_between, utc_date
from tallylake.jobs import job
from tallylake.operators.audits import audit_keys, audit_value_set
from tallylake.operators.dedupe import latest_per_key, sample_per_key, top_per_key
from tallylake.operators.merge import union_all
from tallylake.plans.payments import model
from tallylake.plans.payments.model import KEY
from tallylake.sources.inputs import read_input

TABLE_KEYS = {
    "payment_events": ("event_id",),
    "event_log": ("event_id",),
    "transaction_state": KEY,
    "staged_changes": ("stage_id", *KEY),
}


def audit_code_columns(deliveries: DataFrame) -> DataFrame:
    """Return the unexpected values and missing expected values for each day and code column."""
    code_cols = ("status", "currency", "payment_method")
    combinations = deliveries.groupBy("dt", *code_cols).agg(F.count("*").alias("rows"))
    values = combinations.unpivot(
        ["dt", "rows"], list(code_cols), "column_name", "value"
    )
    counts = values.groupBy("dt", "column_name", "value").agg(
        F.sum("rows").alias("row_count")
    )
    expected = (
        F.when(F.col("column_name") == "status", F.lit(list(model.STATUSES)))
        .when(F.col("column_name") == "currency", F.lit(list(model.CURRENCIES)))
        .when(F.col("dt") < model.INSTANT_METHOD_START, F.lit(list(model.BASE_METHODS)))
        .otherwise(F.lit([*model.BASE_METHODS, model.INSTANT_METHOD]))
    )
    return audit_value_set(counts, ["dt", "column_name"], expected).filter(
        "finding != 'ok'"
    )


def get_last_logged_events(log: DataFrame) -> DataFrame:
    """Return the latest event from each transaction's last ingestion date, which its state should reflect."""
    events = model.filter_with_transaction_id(log).withColumn(
        "dt", utc_date("ingested_at")
    )
    return latest_per_key(events, KEY, model.ARRIVAL_ORDER).drop("dt")


def reconcile(log: DataFrame, state: DataFrame) -> DataFrame:
    """Return transactions missing from the log or the state, or whose status, amount or time differs between them."""
    log_rows = get_last_logged_events(log).selectExpr(
        *KEY,
        "event_id AS log_event_id",
        "status AS log_status",
        "amount AS log_amount",
        "event_timestamp AS log_time",
    )
    state_rows = state.selectExpr(
        *KEY,
        "status AS state_status",
        "amount AS state_amount",
        "last_updated_at AS state_time",
    )
    values_match = F.expr(
        "log_status <=> state_status AND log_amount <=> state_amount AND log_time <=> state_time"
    )
    finding = (
        F.when(F.isnull("in_state"), "missing_in_state")
        .when(F.isnull("log_event_id"), "missing_in_log")
        .when(~values_match, "differs")
    )
    joined = log_rows.join(
        state_rows.withColumn("in_state", F.lit(True)), list(KEY), "full"
    )
    findings = joined.select(
        *KEY, finding.alias("finding"), *log_rows.columns[1:], *state_rows.columns[1:]
    )
    return findings.filter("finding IS NOT NULL")


def count_pending_by_age(state: DataFrame, at: datetime) -> DataFrame:
    """Count transactions still in INITIATED status, grouped by payment method and age as of `at`."""
    age_days = seconds_between("last_updated_at", F.lit(at)) / 86_400
    age_bucket = (
        F.when(age_days < 1, "under_a_day")
        .when(age_days < 7, "under_a_week")
        .when(age_days >= 7, "a_week_or_more")
        .otherwise("unknown")
    )
    pending = state.filter(F.col("status") == "INITIATED").groupBy(
        "payment_method", age_bucket.alias("age")
    )
    return pending.agg(
        F.count("*").alias("transactions"),
        sum_amounts("amount").alias("pending_amount"),
        F.min("last_updated_at").alias("oldest_updated_at"),
    )


def sample_by_status(state: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a reproducible uniform sample per status, numbered by transaction ID, with each status's row count."""
    output_cols = (*KEY, "merchant_id", "amount", "last_updated_at")
    sampled = sample_per_key(
        state.select("status", *output_cols), ["status"], "transaction_id", size, seed
    )
    numbered = sampled.withColumn(
        "sample_no", F.row_number().over(Window.partitionBy("status").orderBy(*KEY))
    )
    counts = state.groupBy(F.col("status").alias("counted")).agg(
        F.count("*").alias("status_rows")
    )
    return numbered.join(counts, F.expr("status <=> counted")).select(
        "status", "sample_no", "status_rows", *output_cols
    )


@job
def audit_keys_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row counts, null keys and duplicate keys across the payment tables."""
    return union_all(
        audit_keys(read_input(spark, data_dir, name), keys).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys in TABLE_KEYS.items()
    )


@job
def audit_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each daily batch for unexpected or missing statuses, currencies and payment methods."""
    return audit_code_columns(read_input(spark, data_dir, "payment_events"))


@job
def log_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose state does not match the event log, for example after manual edits or partial loads."""
    return reconcile(
        read_input(spark, data_dir, "event_log"),
        read_input(spark, data_dir, "transaction_state"),
    )


@job
def pending_transaction_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Report pending transactions by age; old ones suggest lost events or a stalled payment method."""
    return count_pending_by_age(read_input(spark, data_dir, "transaction_state"), at)


@job
def largest_transactions(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the largest transactions of each status as reproducible examples for an audit."""
    state = read_input(spark, data_dir, "transaction_state").select(
        *KEY, "status", "merchant_id", "amount"
    )
    largest = top_per_key(
        state,
        ["status"],
        [F.desc("amount"), F.asc("transaction_id")],
        count,
        "amount_rank",
    )
    return largest.select(*KEY, "status", "amount_rank", "merchant_id", "amount")


@job
def sample_transactions(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 7
) -> DataFrame:
    """Draw a reproducible random sample of transactions, stratified by status, for spot checks."""
    return sample_by_status(
        read_input(spark, data_dir, "transaction_state"), size, seed
    )
