"""Constants and business rules shared by all payment jobs.

A *delivery* is one arrival of an *event* in a daily batch `dt`; an event may be delivered many times. The *log* holds
the first delivery of each event. The *state* holds one row per transaction, with all values from a single delivery.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.money import Money
from tallylake.operators.dedupe import earliest_per_key, latest_per_key
from tallylake.operators.merge import find_unmatched_rows
from tallylake.tables.keyed import align_to_buckets, read_candidate_rows
from tallylake.tables.versioned import VersionedTable

# Expected code values in the feed, and the launch date of the instant payment method and its bank fields.
STATUSES = ("INITIATED", "COMPLETED", "FAILED", "REFUNDED", "CHARGEBACK")
CURRENCIES = ("NPR",)
BASE_METHODS = ("WALLET_BALANCE", "CARD", "BANK_TRANSFER")
INSTANT_METHOD = "BANK_TRANSFER_INSTANT"
INSTANT_METHOD_START = date(2026, 1, 21)

KEY = ("transaction_id",)
# The latest batch takes precedence, even if its event is older. This matches a day-by-day load.
ARRIVAL_ORDER = ("dt", "event_timestamp", "event_id")
# The latest event takes precedence, regardless of when it arrived.
EVENT_TIME_ORDER = ("event_timestamp", "event_id", "dt")

# Maps event column names to their names in the state table.
STATE_COLUMN_RENAMES = {
    "event_type": "last_event_type",
    "event_timestamp": "last_updated_at",
}


def is_sale(status: str = "status") -> Column:
    """Return whether the status is a completed sale, for which money is owed to the merchant."""
    return F.col(status) == "COMPLETED"


def is_correction(status: str = "status") -> Column:
    """Return whether the status is a refund or chargeback, which returns money to the customer."""
    return F.col(status).isin("REFUNDED", "CHARGEBACK")


def is_reversal() -> Column:
    """Return whether the status is a correction or a failure. A failure reverses a sale without moving money."""
    return F.col("status").isin("REFUNDED", "CHARGEBACK", "FAILED")


def has_known_status() -> Column:
    """Return whether the status exactly matches one of `STATUSES`, or null if the status is null."""
    return F.col("status").isin(*STATUSES)


def payout(status: str = "status", amount: str = "amount") -> Money:
    """Return a row's contribution to its merchant's net payout.

    A correction replaces its sale and is also subtracted, so a refunded sale of 100 nets -100.
    """
    return Money.of(amount) * F.when(is_sale(status), 1).when(
        is_correction(status), -1
    ).otherwise(0)


def filter_with_transaction_id(events: DataFrame) -> DataFrame:
    """Return the events with a non-null transaction ID."""
    return events.filter("transaction_id IS NOT NULL")


def to_state_rows(events: DataFrame, *extra: str) -> DataFrame:
    """Project events onto the state schema, followed by any `extra` columns."""
    return events.withColumnsRenamed(STATE_COLUMN_RENAMES).select(
        *schemas.STATE.names, *extra
    )


def get_latest_deliveries(
    deliveries: DataFrame, order: tuple[str, ...] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each transaction's latest delivery by `order`, which determines its state."""
    return latest_per_key(filter_with_transaction_id(deliveries), KEY, order)


def get_latest_daily_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each transaction's latest delivery within each daily batch."""
    return latest_per_key(
        filter_with_transaction_id(deliveries),
        [*KEY, "dt"],
        ["event_timestamp", "event_id"],
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by event ID, keeping the earliest delivery."""
    return earliest_per_key(deliveries, ["event_id"], ["dt"])


def get_known_events(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per event: the logged row (with a null `dt`) if present, otherwise the earliest delivery."""
    return deduplicate_deliveries(deliveries.unionByName(log, allowMissingColumns=True))


def find_unlogged_events(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each event that is not in the log."""
    return find_unmatched_rows(deduplicate_deliveries(deliveries), log, ["event_id"])


def events_to_log(
    log: VersionedTable, deliveries: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Find new events like `find_unlogged_events`, without shuffling a log that is bucketed by event ID.

    The result is partitioned to match the log's buckets. `batch_size` is the number of deliveries, if known.
    """
    deduplicated = align_to_buckets(log, deduplicate_deliveries(deliveries))
    if not log.head.folders:
        return deduplicated
    # Avoid an anti join: Catalyst would push it below the repartition and then shuffle the log to match the batch.
    logged_ids = read_candidate_rows(log, deliveries, batch_size).select(
        "event_id", F.lit(True).alias("logged")
    )
    return (
        deduplicated.join(logged_ids, "event_id", "left")
        .filter("logged IS NULL")
        .drop("logged")
    )
