"""Audit refunds, chargebacks and disputes, and match corrections to their original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions import is_true
from tallylake.functions.money import Money
from tallylake.functions.times import seconds_between
from tallylake.jobs import job
from tallylake.operators.history import batch_order_window, is_live
from tallylake.operators.joins import (
    as_of_join,
    match_as_of,
    lookup_join,
    filter_by_keys,
)
from tallylake.operators.merge import find_unmatched_rows
from tallylake.operators.ordering import number_rows_per_key
from tallylake.plans.payments import model
from tallylake.plans.payments.model import KEY
from tallylake.sources.folders import checkpoint
from tallylake.sources.inputs import read_input


def audit_corrections(history: DataFrame) -> DataFrame:
    """Return the transactions whose latest version is a correction.

    Each row includes the start of the final run of consecutive corrections and the version preceding that run.
    """
    window = batch_order_window(KEY)
    audit_columns = ("merchant_id", "status", "amount", "last_updated_at")
    is_corrected = is_live() & is_true(model.is_correction())
    versions = history.select(
        *KEY,
        *audit_columns,
        "batch_id",
        "loaded_at",
        is_corrected.alias("corrected"),
        (is_corrected & ~F.lag(is_corrected, 1, False).over(window)).alias(
            "starts_run"
        ),
        F.lag(F.when(is_live(), F.struct(*audit_columns))).over(window).alias("before"),
        F.lead("batch_id").over(window).isNull().alias("is_last"),
    )
    start = F.last(
        F.when(F.col("starts_run"), F.struct("batch_id", "loaded_at", "before")),
        ignorenulls=True,
    )
    runs = versions.withColumn(
        "start",
        start.over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return runs.filter("is_last AND corrected").selectExpr(
        *KEY,
        *audit_columns,
        "start.batch_id AS corrected_batch_id",
        "start.loaded_at AS corrected_at",
        "start.before.merchant_id AS before_merchant_id",
        "start.before.status AS before_status",
        "start.before.amount AS before_amount",
        "start.before.last_updated_at AS before_updated_at",
    )


def match_original_sales(event_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match each distinct refund and chargeback to its transaction's latest sale as of the correction's event time."""
    sale_columns = ("event_timestamp", "event_id", "amount", "merchant_id")
    is_monetary = model.is_sale() | model.is_correction()
    events = (
        model.get_known_events(event_log, deliveries)
        .filter(is_monetary)
        .select(*KEY, "status", *sale_columns)
    )
    raw_events = deliveries.unionByName(event_log, allowMissingColumns=True).filter(
        is_monetary
    )
    matched = match_as_of(
        events,
        KEY,
        "event_timestamp",
        model.is_correction(),
        F.struct(*sale_columns),
        sized_by=raw_events,
    )
    return matched.select(
        "event_id",
        *KEY,
        "status",
        "amount",
        F.col("match.event_id").alias("original_event_id"),
        F.col("match.amount").alias("original_amount"),
        seconds_between("match.event_timestamp", "event_timestamp").alias(
            "delay_seconds"
        ),
        F.expr(
            "if(match IS NULL, NULL, NOT merchant_id <=> match.merchant_id) AS merchant_changed"
        ),
    )


def find_overcorrected_transactions(events: DataFrame) -> DataFrame:
    """Find transactions whose refunds and chargebacks total more than their sales, given deduplicated events.

    The state table cannot show this because it keeps only the last correction. Only positive sale amounts count as
    money collected.
    """
    totals = (
        model.filter_with_transaction_id(events)
        .filter(model.is_sale() | model.is_correction())
        .groupBy(*KEY)
        .agg(
            F.count_if(model.is_sale()).alias("sales"),
            F.count_if(model.is_correction()).alias("corrections"),
            Money.of("amount", model.is_sale() & (F.col("amount") > 0))
            .sum()
            .stored()
            .alias("sold"),
            Money.of("amount", model.is_correction()).sum().stored().alias("corrected"),
        )
    )
    sale_total = Money.at("sold")
    correction_total = Money.at("corrected")
    return totals.select(
        *KEY,
        "sales",
        "corrections",
        sale_total.amount().alias("sale_amount"),
        correction_total.amount().alias("corrected_amount"),
        (correction_total - sale_total).amount().alias("excess_amount"),
    ).filter("excess_amount > 0")


def join_state_as_of_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each request to the published version of its transaction as of the request time."""
    version = F.struct(
        "batch_id", is_live().alias("live"), "merchant_id", "status", "amount"
    )
    lookups = requests.select("request_id", *KEY, "requested_at")
    return as_of_join(
        lookups,
        filter_by_keys(history, lookups, KEY),
        KEY,
        "requested_at",
        "loaded_at",
        version,
    ).selectExpr(
        *lookups.columns,
        "match.live IS TRUE AS found",
        *(
            f"if(match.live, match.{name}, NULL) AS {name}"
            for name in ("batch_id", "merchant_id", "status", "amount")
        ),
    )


def trace_disputes(
    requests: DataFrame, event_log: DataFrame, state: DataFrame
) -> DataFrame:
    """Return each disputed transaction's current status and its logged events, numbered in event-time order.

    A transaction with no logged events gets a single row with `event_no` 0.
    """
    request_counts = (
        model.filter_with_transaction_id(requests)
        .groupBy(*KEY)
        .agg(F.count("*").alias("requests"))
    )
    disputed = checkpoint(
        request_counts.join(
            state.selectExpr(*KEY, "status AS current_status"), list(KEY), "left"
        )
    )

    logged_events = event_log.selectExpr(
        *KEY, "event_id", "status AS event_status", "amount", "event_timestamp"
    )
    dispute_events = checkpoint(
        lookup_join(logged_events, disputed, KEY, "inner").distinct()
    )
    audit_trail = number_rows_per_key(
        dispute_events, KEY, ["event_timestamp", "event_id"], "event_no"
    )
    unmatched_disputes = find_unmatched_rows(disputed, dispute_events, KEY).withColumn(
        "event_no", F.lit(0)
    )
    return audit_trail.unionByName(unmatched_disputes, allowMissingColumns=True).select(
        *KEY,
        "event_no",
        "requests",
        "current_status",
        "event_id",
        "event_status",
        "amount",
        "event_timestamp",
    )


def _read_log_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "event_log"), read_input(
        spark, data_dir, "payment_events"
    )


@job
def corrected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions whose current status is refunded or charged back."""
    corrected = read_input(spark, data_dir, "transaction_state").filter(
        model.is_correction()
    )
    return corrected.select(*KEY, "merchant_id", "amount", "status", "last_updated_at")


@job
def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current and pre-correction state of every refunded or charged-back transaction."""
    return audit_corrections(read_input(spark, data_dir, "transaction_history"))


@job
def corrections_to_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every refund and chargeback to its original sale, across the event log and new deliveries."""
    return match_original_sales(*_read_log_and_deliveries(spark, data_dir))


@job
def excess_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose corrections exceed the amount collected, such as those refunded twice."""
    return find_overcorrected_transactions(
        model.get_known_events(*_read_log_and_deliveries(spark, data_dir))
    )


@job
def state_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the published transaction state as of each refund request."""
    requests = read_input(spark, data_dir, "correction_requests")
    return join_state_as_of_requests(
        requests, read_input(spark, data_dir, "transaction_history")
    )


@job
def dispute_event_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each disputed transaction's current status and its full audit trail of logged events."""
    input_names = ("correction_requests", "event_log", "transaction_state")
    return trace_disputes(*(read_input(spark, data_dir, name) for name in input_names))
