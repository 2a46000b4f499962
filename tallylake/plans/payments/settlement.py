"""Merchant settlement reports. Amounts are summed exactly, and currency is ignored unless a report states otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.money import Money
from tallylake.jobs import job
from tallylake.operators.audits import fingerprint, require_equal
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.history import apply_changes, is_live, state_at_batch
from tallylake.operators.ordering import number_rows
from tallylake.plans.payments import model
from tallylake.plans.payments.versions import find_tagged_batches
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import read_input
from tallylake.tables.versioned import VersionedTable


def settlement_aggregates() -> list[Column]:
    """Return aggregate expressions over state rows: the transaction count and the completed and corrected totals."""
    return [
        F.count("*").alias("transactions"),
        Money.of("amount", model.is_sale()).sum().stored().alias("completed"),
        Money.of("amount", model.is_correction()).sum().stored().alias("corrected"),
    ]


def with_net_payout(totals: DataFrame) -> DataFrame:
    """Add the net payout to `settlement_aggregates` totals, subtracting exactly before converting to amounts."""
    completed = Money.at("completed")
    corrected = Money.at("corrected")
    exact = {
        "completed_amount": completed,
        "corrected_amount": corrected,
        "net_payout": completed - corrected,
    }
    return totals.withColumns(
        {name: money.amount() for name, money in exact.items()}
    ).drop("completed", "corrected")


def settle(state: DataFrame) -> DataFrame:
    """Compute each merchant's transaction count, completed amount, corrected amount and net payout."""
    return with_net_payout(state.groupBy("merchant_id").agg(*settlement_aggregates()))


def build_settlement_report(state: DataFrame) -> DataFrame:
    """Build the settlement report, ranked by descending net payout."""
    order_by = [F.desc("net_payout"), F.asc_nulls_last("merchant_id")]
    return number_rows(settle(state).drop("transactions"), order_by, "payout_rank")


def compute_payout_deltas(versions: DataFrame, step_col: str) -> DataFrame:
    """Compute the non-zero `change` in net payout per merchant and step.

    `versions` has a merchant, status and amount per transaction and step. A null step marks the opening balance and
    produces no row. To avoid rebuilding the state, each version adds its payout at its own step and reverses it at
    the step that replaces it.
    """
    periods = versions.withColumn(
        "replaced_in",
        F.lead(step_col).over(Window.partitionBy(*model.KEY).orderBy(step_col)),
    )
    entries = periods.filter(model.is_sale() | model.is_correction()).selectExpr(
        "merchant_id",
        "status",
        f"stack(2, {step_col}, amount, replaced_in, -amount) AS ({step_col}, amount)",
    )
    per_step = entries.filter(F.isnotnull(step_col)).groupBy("merchant_id", step_col)
    return per_step.agg(model.payout().sum().stored().alias("change")).filter(
        ~Money.at("change").is_zero()
    )


def compute_payout_changes(history: DataFrame) -> DataFrame:
    """Compute each merchant's net payout after every batch that changed it."""
    versions = history.withColumn("status", F.when(is_live(), F.col("status")))
    change = Money.at("change")
    net_payout = change.sum(Window.partitionBy("merchant_id").orderBy("batch_id"))
    return compute_payout_deltas(versions, "batch_id").select(
        "merchant_id",
        "batch_id",
        change.amount().alias("payout_change"),
        net_payout.amount().alias("net_payout"),
    )


def compute_daily_payouts(state: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the amount payable to each merchant after each daily load, assuming the opening state is settled.

    Payouts are never clawed back. A decrease in net payout is carried forward as debt and offset against later days,
    so the cumulative amount paid is the running maximum of the balance.
    """
    daily_rows = model.to_state_rows(
        model.get_latest_daily_deliveries(deliveries), "dt"
    )
    window = Window.partitionBy("merchant_id").orderBy("dt")
    change = Money.at("change")
    balance = Money.at("balance")
    total_paid = balance.max(window)
    prev_total_paid = balance.max(window.rowsBetween(Window.unboundedPreceding, -1))
    deltas = compute_payout_deltas(
        state.unionByName(daily_rows, allowMissingColumns=True), "dt"
    )
    return deltas.withColumn("balance", change.sum(window).stored()).select(
        "merchant_id",
        "dt",
        change.amount().alias("payout_change"),
        (total_paid - prev_total_paid).amount().alias("paid_amount"),
        (total_paid - balance).amount().alias("carried_debt"),
    )


def compare_payouts(pinned: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Compare each merchant's transaction count and net payout between two state snapshots."""
    combined = pinned.withColumn("is_pinned", F.lit(True)).unionByName(
        refreshed.withColumn("is_pinned", F.lit(False))
    )
    before, after = (
        model.payout().only(F.col("is_pinned") == is_pinned).sum()
        for is_pinned in (True, False)
    )
    return combined.groupBy("merchant_id").agg(
        F.expr("count_if(is_pinned) AS pinned_transactions"),
        F.expr("count_if(NOT is_pinned) AS refreshed_transactions"),
        before.amount().alias("pinned_payout"),
        after.amount().alias("refreshed_payout"),
        (after - before).amount().alias("payout_change"),
    )


@job
def merchant_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's completed amount, corrected amount and net payout, largest payout first."""
    return build_settlement_report(read_input(spark, data_dir, "transaction_state"))


@job
def settlement_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle new deliveries by currency and merchant, with a subtotal per currency and no cross-currency total."""
    latest_deliveries = model.get_latest_deliveries(
        read_input(spark, data_dir, "payment_events")
    )
    per_merchant = latest_deliveries.groupBy("currency", "merchant_id").agg(
        *settlement_aggregates()
    )
    grouped = per_merchant.groupingSets(
        [["currency", "merchant_id"], ["currency"]], "currency", "merchant_id"
    )
    sums = (
        Money.at(name).sum().stored().alias(name) for name in ("completed", "corrected")
    )
    is_total = (F.grouping("merchant_id") == 1).alias("is_total")
    return with_net_payout(
        grouped.agg(is_total, F.sum("transactions").alias("transactions"), *sums)
    )


@job
def settlement_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each merchant's net payout across all versions of the state."""
    return compute_payout_changes(read_input(spark, data_dir, "transaction_history"))


@job
def merchant_daily_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's payout after each daily load, carrying refunds in excess of sales forward as debt."""
    state = read_input(spark, data_dir, "transaction_state")
    deliveries = read_input(spark, data_dir, "payment_events")
    return compute_daily_payouts(state, deliveries)


@job
def pinned_version_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    reader: str = "warehouse",
    output: str | None = None,
) -> DataFrame:
    """Branch at a reader's pinned version, commit the later batches, advance the branch, and compare payouts."""
    history = read_input(spark, data_dir, "transaction_history")
    pinned_batch = find_tagged_batches(
        read_input(spark, data_dir, "table_commits"), "pinned.by", reader
    ).last

    table = VersionedTable.create(
        spark, f"{work_folder(spark, output)}/state", schemas.STATE
    )
    table.overwrite(state_at_batch(history, model.KEY, pinned_batch).drop("batch_id"))
    expected_fingerprint = fingerprint(table.create_branch(reader).read())

    later_changes = (
        history
        if pinned_batch is None
        else history.filter(F.col("batch_id") > pinned_batch)
    )
    table.overwrite(
        apply_changes(
            table.read(),
            latest_per_key(later_changes, model.KEY, ["batch_id"]),
            model.KEY,
        )
    )
    pinned = table.open_branch(reader).read()
    require_equal(
        "the pinned reader's rows after later commits",
        fingerprint(pinned),
        expected_fingerprint,
    )

    return compare_payouts(pinned, table.create_branch(reader).read())
