"""Streaming sinks that apply micro-batches to stored tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake import schemas
from tallylake.functions.money import MONEY, Money
from tallylake.functions.times import utc_date, utc_hour
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.history import is_live
from tallylake.operators.joins import band_join, filter_by_keys
from tallylake.plans.payments import model
from tallylake.plans.payments.feed import (
    select_accepted,
    select_quarantined,
    validate_deliveries,
    parse_and_validate_lines,
)
from tallylake.plans.payments.model import KEY
from tallylake.plans.payments.settlement import with_net_payout
from tallylake.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP, columns
from tallylake.session import cached, run_concurrently
from tallylake.sources.buckets import BucketSpec
from tallylake.sources.json_files import stream_daily_lines
from tallylake.sources.parquet import PartitionField
from tallylake.streaming.runner import (
    Sink,
    append_once,
    commit_batch,
    is_batch_pending,
    upsert_once,
)
from tallylake.tables.keyed import read_candidate_rows
from tallylake.tables.merged import MergeOnReadTable
from tallylake.tables.versioned import VersionedTable


def _create_bucketed_table(
    spark: SparkSession, root: str, schema: StructType, key: str
) -> VersionedTable:
    return VersionedTable.create(
        spark, root, schema, buckets=BucketSpec.for_cluster(spark, key)
    )


def _sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all non-key columns."""
    sums = (
        (
            Money.at(name).sum().stored()
            if dtype == MONEY.simpleString()
            else F.sum(name)
        ).alias(name)
        for name, dtype in rows.dtypes
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*sums)


class EventLogSink(Sink):
    """Appends deduplicated events, keeping the first delivery of each. Days must arrive in chronological order."""

    INPUT = schemas.DELIVERY

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.log = _create_bucketed_table(
            spark, f"{root}/event_log", schemas.DELIVERY, "event_id"
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        append_once(self.log, model.events_to_log(self.log, batch_df), number)

    def read(self) -> DataFrame:
        return self.log.read()


class CurrentStateSink(Sink):
    """Maintains the latest event for each transaction, regardless of arrival order."""

    INPUT = schemas.DELIVERY
    STATE = columns(schemas.STATE, dt=DATE, event_id=STRING)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        keep_latest = partial(
            latest_per_key, order_by=["last_updated_at", "event_id", "dt"]
        )
        self.state = MergeOnReadTable(
            _create_bucketed_table(spark, f"{root}/state", self.STATE, *KEY),
            KEY,
            keep_latest,
        )
        self.quarantine = VersionedTable.create(
            spark, f"{root}/quarantine", schemas.QUARANTINED_LINE
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        validated_df = validate_deliveries(batch_df)
        run_concurrently(
            self.spark,
            partial(
                append_once, self.quarantine, select_quarantined(validated_df), number
            ),
            partial(
                upsert_once,
                self.state,
                model.to_state_rows(select_accepted(validated_df), "dt", "event_id"),
                number,
            ),
        )

    def read(self) -> DataFrame:
        return self.state.read().select(*schemas.STATE.names)


class SettlementSink(Sink):
    """Maintains merchant payouts. When a transaction's entry is superseded, its prior contribution is retracted."""

    INPUT = columns(
        transaction_id=STRING,
        event_timestamp=TIMESTAMP,
        event_id=STRING,
        merchant_id=STRING,
        status=STRING,
        amount=DOUBLE,
        dt=DATE,
    )
    TOTALS = columns(
        merchant_id=STRING, transactions=LONG, completed=MONEY, corrected=MONEY
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        keep_latest = partial(latest_per_key, order_by=model.ARRIVAL_ORDER)
        self.ledger = MergeOnReadTable(
            _create_bucketed_table(spark, f"{root}/ledger", self.INPUT, *KEY),
            KEY,
            keep_latest,
        )
        totals_table = VersionedTable.create(spark, f"{root}/settlement", self.TOTALS)
        self.totals = MergeOnReadTable(totals_table, ["merchant_id"], _sum_by_key)

    def apply(self, batch_df: DataFrame, number: int) -> None:
        """Apply a micro-batch to the merchant totals and the ledger.

        The ledger is committed last, so a retried batch is always compared with the same prior ledger state.
        """
        ledger = self.ledger.stored
        if is_batch_pending(ledger, number):
            staged = ledger.write(
                self.ledger.merge(
                    model.filter_with_transaction_id(batch_df).select(*self.INPUT.names)
                )
            )
            adjustments_df = self._adjustments(
                ledger.read_buckets([staged]), read_candidate_rows(ledger, batch_df)
            )
            upsert_once(self.totals, adjustments_df, number)
            ledger.add(staged, micro_batch=number)
            self.ledger.compact_if_due()

    def read(self) -> DataFrame:
        return with_net_payout(self.totals.read().filter("transactions > 0"))

    @staticmethod
    def _adjustments(
        incoming_df: DataFrame, unmerged_ledger_df: DataFrame
    ) -> DataFrame:
        entry = F.struct(*model.ARRIVAL_ORDER, "merchant_id", "status", "amount")
        existing_df = unmerged_ledger_df.select(*KEY, entry.alias("old"))
        joined_df = incoming_df.select(*KEY, entry.alias("new")).join(
            existing_df, list(KEY), "left"
        )
        upserts_df = latest_per_key(joined_df, KEY, ["old"]).filter(
            "old IS NULL OR new > old"
        )
        deltas_df = upserts_df.selectExpr(
            "stack(2, 1, new, -1, old) AS (sign, entry)"
        ).filter("entry IS NOT NULL")
        signed_df = deltas_df.selectExpr(
            "sign", "entry.merchant_id", "entry.status", "sign * entry.amount AS amount"
        )
        return signed_df.select(
            "merchant_id",
            F.col("sign").alias("transactions"),
            Money.of("amount", model.is_sale()).stored().alias("completed"),
            Money.of("amount", model.is_correction()).stored().alias("corrected"),
        )


class HourlyVolumeSink(Sink):
    """Counts raw feed lines per event hour and payment method. Late lines count toward their original event hour."""

    INPUT = schemas.FEED_LINE
    VOLUME = columns(
        event_hour=TIMESTAMP,
        payment_method=STRING,
        deliveries=LONG,
        late_deliveries=LONG,
        money=MONEY,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        volume_table = VersionedTable.create(
            spark, f"{root}/hourly_volume", self.VOLUME
        )
        self.volume = MergeOnReadTable(
            volume_table, ["event_hour", "payment_method"], _sum_by_key
        )
        self.quarantine = VersionedTable.create(
            spark, f"{root}/quarantine", schemas.QUARANTINED_LINE
        )

    def watch(self, inbox: str, **options: object) -> DataFrame:
        """Stream lines from JSON files arriving in the dt=YYYY-MM-DD partitions under `inbox`."""
        return stream_daily_lines(self.spark, inbox, **options)

    def apply(self, batch_df: DataFrame, number: int) -> None:
        required_cols = (
            *schemas.QUARANTINED_LINE.names,
            "event_timestamp",
            "payment_method",
            "amount",
        )
        with cached(
            parse_and_validate_lines(batch_df).select(*required_cols)
        ) as validated_df:
            metrics_df = validated_df.filter("NOT rejected").select(
                utc_hour("event_timestamp").alias("event_hour"),
                "payment_method",
                F.lit(1).alias("deliveries"),
                F.when(F.col("dt") > utc_date("event_timestamp"), 1)
                .otherwise(0)
                .alias("late_deliveries"),
                Money.of("amount").stored().alias("money"),
            )
            run_concurrently(
                self.spark,
                partial(
                    append_once,
                    self.quarantine,
                    select_quarantined(validated_df),
                    number,
                ),
                partial(upsert_once, self.volume, metrics_df, number),
            )

    def read(self) -> DataFrame:
        return (
            self.volume.read()
            .withColumn("amount_sum", Money.at("money").amount())
            .drop("money")
        )


class CorrectionAlertSink(Sink):
    """Appends one alert for each (sale, reversal) pair within the alert window, regardless of arrival order."""

    INPUT = columns(
        transaction_id=STRING, event_id=STRING, event_timestamp=TIMESTAMP, status=STRING
    )
    ALERTS = columns(
        transaction_id=STRING,
        completed_event_id=STRING,
        completed_at=TIMESTAMP,
        correction_event_id=STRING,
        corrected_at=TIMESTAMP,
        correction_status=STRING,
    )

    def __init__(
        self, spark: SparkSession, root: str, within: timedelta = timedelta(hours=72)
    ) -> None:
        super().__init__(spark, root)
        self.within = within
        daily_layout = [PartitionField("event_timestamp", "day")]
        self.seen = VersionedTable.create(
            spark, f"{root}/seen_events", self.INPUT, daily_layout
        )
        self.alerts = VersionedTable.create(spark, f"{root}/alerts", self.ALERTS)

    def apply(self, batch_df: DataFrame, number: int) -> None:
        """Append alerts for pairs with at least one new event. Events are marked seen only after the alerts commit."""
        if not is_batch_pending(self.seen, number):
            return
        events_df = (
            batch_df.select(*self.INPUT.names)
            .filter(model.is_sale() | model.is_reversal())
            .dropna()
        )
        with cached(
            filter_by_keys(self._seen_near(events_df), events_df, KEY)
        ) as seen_df:
            staged = self.seen.write(
                events_df.distinct().join(seen_df, self.INPUT.names, "left_anti")
            )
            append_once(
                self.alerts,
                self._new_pairs(seen_df, self.seen.read_folders([staged])),
                number,
            )
            commit_batch(self.seen, staged, number)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _seen_near(self, events_df: DataFrame) -> DataFrame:
        """Read seen events from only the date partitions within the alert window of an event in `events_df`."""
        window_days = math.ceil(self.within / timedelta(days=1))
        event_days_df = events_df.select(
            F.unix_date(utc_date("event_timestamp")).alias("day")
        ).distinct()
        scan_days_df = event_days_df.selectExpr(
            f"explode(sequence(day - {window_days}, day + {window_days})) AS day"
        )
        day_starts_df = scan_days_df.selectExpr(
            "timestamp_seconds(86400L * day) AS event_timestamp"
        )
        return self.seen.read_folders(self.seen.partitions_of(day_starts_df))

    def _new_pairs(self, seen_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the (sale, reversal) pairs that include at least one new event.

        With `new_sale` in the join key, seen reversals match only new sales, so existing pairs are not recomputed.
        """
        events_df = seen_df.withColumn("is_new", F.lit(False)).union(
            new_df.withColumn("is_new", F.lit(True))
        )
        sales_df = events_df.filter(model.is_sale()).selectExpr(
            *KEY,
            "is_new AS new_sale",
            "event_id AS completed_event_id",
            "event_timestamp AS completed_at",
        )
        reversals_df = events_df.filter(model.is_reversal()).selectExpr(
            *KEY,
            "explode(if(is_new, array(true, false), array(true))) AS new_sale",
            "event_id AS correction_event_id",
            "event_timestamp AS corrected_at",
            "status AS correction_status",
        )
        pairs_df = band_join(
            sales_df,
            reversals_df,
            [*KEY, "new_sale"],
            "completed_at",
            "corrected_at",
            self.within,
        )
        return pairs_df.drop("new_sale")


class HistoryReplicaSink(Sink):
    """Applies the change history to a replica. Deletes leave a tombstone so late changes cannot restore the row."""

    VALUES = columns(merchant_id=STRING, status=STRING, amount=DOUBLE)
    INPUT = columns(columns(transaction_id=STRING, batch_id=LONG, op=STRING), VALUES)
    REPLICA = columns(
        columns(transaction_id=STRING, batch_id=LONG, deleted=BOOLEAN),
        VALUES,
        changes_seen=LONG,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.replica = MergeOnReadTable(
            _create_bucketed_table(spark, f"{root}/replica", self.REPLICA, *KEY),
            KEY,
            self._reduce,
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        values = (
            F.when(is_live(), F.col(name)).alias(name) for name in self.VALUES.names
        )
        changes_df = batch_df.select(
            *KEY,
            "batch_id",
            (~is_live()).alias("deleted"),
            *values,
            F.lit(1).alias("changes_seen"),
        )
        upsert_once(self.replica, changes_df, number)

    def read(self) -> DataFrame:
        return self.replica.read()

    @classmethod
    def _reduce(cls, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        latest_change = F.max(F.struct("batch_id", "deleted", *cls.VALUES.names))
        merged_df = rows.groupBy(*keys).agg(
            latest_change.alias("last"), F.sum("changes_seen").alias("changes_seen")
        )
        return merged_df.select(*keys, "last.*", "changes_seen")


SINKS: dict[str, type[Sink]] = {
    "event_log": EventLogSink,
    "current_state": CurrentStateSink,
    "merchant_settlement": SettlementSink,
    "hourly_volume": HourlyVolumeSink,
    "correction_pairs": CorrectionAlertSink,
    "history_replica": HistoryReplicaSink,
}
