"""Current and point-in-time lookups of individual transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.jobs import job
from tallylake.operators.history import state_at_time
from tallylake.plans.payments import model
from tallylake.plans.payments.model import KEY
from tallylake.session import create_small_dataframe
from tallylake.sources.inputs import read_input

DISPUTED_TIME = datetime(2025, 12, 25, 6, 49, 31, tzinfo=UTC)
_DISPLAY_COLUMNS = ("merchant_id", "status", "amount", "last_updated_at")


def look_up(
    state: DataFrame, history: DataFrame, transactions: Sequence[str], at: datetime
) -> DataFrame:
    """Return two rows per distinct ID: its current state (`as_of` 'now') and its state at time `at` ('earlier').

    `found` indicates whether the transaction existed. The ID filter is pushed down to both scans, so only matching
    rows are read and no full historical snapshot is rebuilt.
    """
    ids = sorted(set(transactions))
    id_filter = F.col("transaction_id").isin(ids)
    snapshots = {
        "now": state.filter(id_filter),
        "earlier": state_at_time(history.filter(id_filter), KEY, at),
    }
    current, earlier = (
        df.selectExpr(*KEY, f"'{name}' as_of", "true found", *_DISPLAY_COLUMNS)
        for name, df in snapshots.items()
    )
    lookup_keys = [
        (transaction_id, name) for transaction_id in ids for name in snapshots
    ]
    lookup_keys = create_small_dataframe(
        state.sparkSession, lookup_keys, "transaction_id string, as_of string"
    )
    return lookup_keys.join(current.union(earlier), lookup_keys.columns, "left").fillna(
        {"found": False}
    )


@job
def transaction_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    transactions: Sequence[str] | None = None,
    at: datetime = DISPUTED_TIME,
) -> DataFrame:
    """Show the current and point-in-time state of the given transactions for dispute resolution.

    If no IDs are given, use the lowest ID among transactions corrected after `at` and the lowest among completed ones.
    """
    state = read_input(spark, data_dir, "transaction_state")
    if transactions is None:
        conditions = (
            model.is_correction() & (F.col("last_updated_at") > F.lit(at)),
            model.is_sale(),
        )
        min_ids = state.agg(
            *(
                F.min(F.when(condition, F.col("transaction_id")))
                for condition in conditions
            )
        ).first()
        transactions = [min_id for min_id in min_ids if min_id is not None]
    return look_up(
        state, read_input(spark, data_dir, "transaction_history"), transactions, at
    )
