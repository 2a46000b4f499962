"""Jobs that replay a stored table through each sink in chunks (`waves`), restarting the stream after each chunk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.jobs import job
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import read_input
from tallylake.streaming import sinks
from tallylake.streaming.runner import replay_lines, replay_table

WAVES = 3


@job
def stream_event_log(
    spark: SparkSession, data_dir: str, *, waves: int = WAVES, output: str | None = None
) -> DataFrame:
    """Append streamed deliveries to the event log, deduplicating events across redeliveries and restarts."""
    deliveries_df = read_input(spark, data_dir, "payment_events")
    return replay_table(
        deliveries_df,
        F.unix_date("dt"),
        sinks.EventLogSink,
        work_folder(spark, output),
        waves,
    )


@job
def stream_current_state(
    spark: SparkSession, data_dir: str, *, waves: int = WAVES, output: str | None = None
) -> DataFrame:
    """Maintain the current transaction state from a stream of deliveries that may arrive out of order."""
    deliveries_df = read_input(spark, data_dir, "payment_events")
    return replay_table(
        deliveries_df,
        F.unix_date("dt"),
        sinks.CurrentStateSink,
        work_folder(spark, output),
        waves,
    )


@job
def stream_merchant_settlement(
    spark: SparkSession, data_dir: str, *, waves: int = WAVES, output: str | None = None
) -> DataFrame:
    """Maintain merchant payouts from a stream, retracting a transaction's prior contribution when it is corrected."""
    deliveries_df = read_input(spark, data_dir, "payment_events")
    return replay_table(
        deliveries_df,
        F.unix_date("dt"),
        sinks.SettlementSink,
        work_folder(spark, output),
        waves,
    )


@job
def stream_hourly_volume(
    spark: SparkSession, data_dir: str, *, waves: int = WAVES, output: str | None = None
) -> DataFrame:
    """Aggregate deliveries, late deliveries and amounts per event hour and payment method from the raw feed stream."""
    lines_df = read_input(spark, data_dir, "payment_lines")
    return replay_lines(
        lines_df, sinks.HourlyVolumeSink, work_folder(spark, output), waves
    )


@job
def stream_correction_pairs(
    spark: SparkSession, data_dir: str, *, waves: int = WAVES, output: str | None = None
) -> DataFrame:
    """Emit an alert for each streamed sale that is refunded, charged back or failed within three days."""
    deliveries_df = read_input(spark, data_dir, "payment_events")
    return replay_table(
        deliveries_df,
        F.unix_date("dt"),
        sinks.CorrectionAlertSink,
        work_folder(spark, output),
        waves,
    )


@job
def stream_history_replica(
    spark: SparkSession, data_dir: str, *, waves: int = WAVES, output: str | None = None
) -> DataFrame:
    """Stream the change history to keep a replica of the transaction state in sync."""
    history_df = read_input(spark, data_dir, "transaction_history")
    return replay_table(
        history_df,
        F.col("batch_id"),
        sinks.HistoryReplicaSink,
        work_folder(spark, output),
        waves,
    )
