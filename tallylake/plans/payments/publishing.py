"""Write-audit-publish for the transaction state: staged changes become visible only after passing an audit."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.errors import AuditError, ConflictError
from tallylake.functions.money import Money
from tallylake.functions.times import timestamp_or_now
from tallylake.jobs import job
from tallylake.operators.history import is_live, record_changes
from tallylake.operators.merge import union_all
from tallylake.operators.schema import conform_to_schema
from tallylake.operators.staging import audit_stages, compute_stage_effects
from tallylake.plans.payments import model
from tallylake.plans.payments.model import KEY
from tallylake.plans.payments.versions import create_tracked_state
from tallylake.session import run_concurrently, create_small_dataframe
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import read_input
from tallylake.tables.history import TrackedTable
from tallylake.tables.staging import StagingTable
from tallylake.tables.versioned import VersionedTable


class StageOutcome(NamedTuple):
    """Outcome of a queued stage ('published', 'failed_audit' or 'conflict') and the resulting state row count."""

    stage_id: str
    queue_no: int
    outcome: str
    state_rows: int


def compute_rebuild_changes(log: DataFrame, state: DataFrame) -> DataFrame:
    """Compute the changes needed to rebuild the state from the log in event-time order."""
    latest_events = model.get_latest_deliveries(
        conform_to_schema(log, schemas.EVENT), ("event_timestamp", "event_id")
    )
    return record_changes(state, model.to_state_rows(latest_events), KEY)


def preview_statuses(state: DataFrame, staged: DataFrame) -> DataFrame:
    """Return row counts and amounts per status, before and after applying each stage independently.

    No preview state is materialized. The state is aggregated once, then each stage subtracts the existing rows that
    match its keys and adds its own upserts.
    """

    def aggregate_totals(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.count("*").alias("rows"), Money.of("amount").sum().stored().alias("money")
        )

    stage_ids = staged.agg(F.collect_set("stage_id")).scalar()
    published = (
        aggregate_totals(state, "status")
        .withColumn("stages", stage_ids)
        .withColumn("stage_id", F.explode("stages"))
    )
    replaced = aggregate_totals(
        staged.select("stage_id", *KEY).distinct().join(state, list(KEY)),
        "stage_id",
        "status",
    )
    upserted = aggregate_totals(staged.filter(is_live()), "stage_id", "status")
    entries = union_all(
        df.select(
            "stage_id",
            "status",
            "rows",
            "money",
            F.lit(before).alias("before"),
            F.lit(after).alias("after"),
        )
        for df, before, after in (
            (published, 1, 1),
            (replaced, 0, -1),
            (upserted, 0, 1),
        )
    )
    return entries.groupBy("stage_id", "status").agg(
        F.expr("sum(rows * before) AS published_rows"),
        F.expr("sum(rows * after) AS preview_rows"),
        (Money.at("money") * F.col("before")).sum().amount().alias("published_amount"),
        (Money.at("money") * F.col("after")).sum().amount().alias("preview_amount"),
    )


def compute_payout_impacts(state: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute the nonzero changes in net payout per merchant from applying each stage independently."""
    replaced = staged.select("stage_id", *KEY).distinct().join(state, list(KEY))
    entries = union_all(
        df.select(
            "stage_id",
            "merchant_id",
            "status",
            (sign * F.col("amount")).alias("amount"),
        )
        for df, sign in ((replaced, -1), (staged.filter(is_live()), 1))
    )
    changes = entries.groupBy("stage_id", "merchant_id").agg(
        model.payout().sum().amount().alias("payout_change")
    )
    return changes.filter("payout_change != 0")


def audit_payment_stages(staged: DataFrame, current_batch: int | None) -> DataFrame:
    """Run `audit_stages` with the payments rule: every non-delete row must have a known status."""
    return audit_stages(staged, KEY, model.has_known_status(), current_batch)


def _apply_stage(
    table: TrackedTable,
    staged: DataFrame,
    stage_id: str,
    loaded_at: datetime | None = None,
) -> int:
    changes = staged.filter(F.col("stage_id") == stage_id).select(
        *schemas.STATE.names, "op"
    )
    return table.apply(changes, loaded_at, source=stage_id)


def publish_stage(
    table: TrackedTable,
    staged: DataFrame,
    stage_id: str,
    loaded_at: datetime | None = None,
) -> int:
    """Publish one stage and return its batch ID. Raise if the stage is invalid, stale or already published."""
    if stage_id in table.history.sources:
        raise ConflictError(f"stage {stage_id} has already been published")
    audit = audit_payment_stages(
        staged.filter(F.col("stage_id") == stage_id), table.history.last_batch
    ).first()
    if audit is None or not audit.sound:
        raise AuditError(f"stage {stage_id} is empty or fails its audit: {audit}")
    if audit.stale:
        raise ConflictError(
            f"stage {stage_id} does not rest on the current batch {table.history.last_batch}"
        )
    return _apply_stage(table, staged, stage_id, loaded_at)


def publish_queue(
    table: TrackedTable, staged: DataFrame, loaded_at: datetime | None = None
) -> list[StageOutcome]:
    """Process stages from oldest to newest, publishing each valid stage that does not conflict with a newer change.

    Spark computes audits and conflicts for all stages together, so the driver handles one row per stage. Published
    stages share no transactions, so each becomes one history batch and the state is rewritten once for all of them.
    """
    spark = staged.sparkSession
    history = table.history
    table.catch_up()
    state = table.state.read()
    queue = (
        audit_payment_stages(staged, None)
        .orderBy("staged_at", "stage_id")
        .select("stage_id", "sound")
        .collect()
    )
    valid_changes = staged.filter(
        F.col("stage_id").isin([stage.stage_id for stage in queue if stage.sound])
    )
    row_count, effects = run_concurrently(
        spark,
        state.count,
        compute_stage_effects(valid_changes, state, history.read(), KEY).collect,
    )
    effects_by_stage = {effect.stage_id: effect for effect in effects}

    outcomes, batch_ids = [], {}
    for queue_no, (stage_id, _) in enumerate(queue, start=1):
        effect = effects_by_stage.get(stage_id)
        if effect is None:
            outcome = "failed_audit"
        elif (
            effect.overtaken
            or batch_ids.keys() & effect.rivals
            or stage_id in history.sources
        ):
            outcome = "conflict"
        else:
            outcome = "published"
            row_count = row_count + effect.growth
            batch_ids[stage_id] = history.next_batch + len(batch_ids)
        outcomes.append(StageOutcome(stage_id, queue_no, outcome, row_count))

    if batch_ids:
        batch_id_map = F.map_from_arrays(
            F.lit(list(batch_ids)), F.lit(list(batch_ids.values()))
        )
        metadata_cols = {
            "batch_id": batch_id_map[F.col("stage_id")],
            "loaded_at": timestamp_or_now(loaded_at),
        }
        published = staged.filter(F.col("stage_id").isin(list(batch_ids))).withColumns(
            metadata_cols
        )
        sources = {batch_id: stage_id for stage_id, batch_id in batch_ids.items()}
        history.append_batches(
            published.select(*schemas.STATE.names, "op", *metadata_cols), sources
        )
        table.catch_up()
    return outcomes


@job
def stage_state_rebuild(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the state from the event log, and stage the differences as 'rebuild' without publishing them.

    The stage's base batch is the latest history batch, or 0 if the history is empty.
    """
    base_batch_id = (
        read_input(spark, data_dir, "transaction_history")
        .agg(F.max("batch_id"))
        .first()[0]
        or 0
    )
    log = read_input(spark, data_dir, "event_log")
    state = read_input(spark, data_dir, "transaction_state")
    staging = StagingTable.create(
        spark, f"{work_folder(spark, output)}/staging", schemas.STATE
    )
    staging.stage(compute_rebuild_changes(log, state), "rebuild", base_batch_id)
    return staging.read("rebuild").drop("staged_at")


@job
def preview_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published totals per status with the totals that each unpublished stage would produce."""
    state = read_input(spark, data_dir, "transaction_state")
    staged = read_input(spark, data_dir, "staged_changes")
    return preview_statuses(state, staged)


@job
def stage_payout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each unpublished stage would change each merchant's payout, for review before approval."""
    state = read_input(spark, data_dir, "transaction_state")
    staged = read_input(spark, data_dir, "staged_changes")
    return compute_payout_impacts(state, staged)


@job
def audit_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every unpublished stage for null or duplicate keys, unknown statuses and a stale base batch."""
    current_batch = (
        read_input(spark, data_dir, "transaction_history")
        .agg(F.max("batch_id"))
        .first()[0]
    )
    return audit_payment_stages(
        read_input(spark, data_dir, "staged_changes"), current_batch
    ).selectExpr(
        "stage_id",
        "staged_rows",
        "null_keys",
        "repeated_keys",
        "invalid_rows AS bad_statuses",
        "stale",
        "sound AND NOT stale AS passed",
    )


@job
def publish_staged(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the oldest valid, non-stale stage, and return the state with `stage_id` set on the rows it wrote."""
    table = create_tracked_state(spark, data_dir, work_folder(spark, output))
    staged = read_input(spark, data_dir, "staged_changes")
    unpublished = staged.filter(~F.col("stage_id").isin(list(table.history.sources)))
    publishable = audit_payment_stages(unpublished, table.history.last_batch).filter(
        "sound AND NOT stale"
    )

    source_stage_id = F.lit(None).cast("string")
    if (
        oldest_stage := publishable.orderBy("staged_at", "stage_id")
        .select("stage_id")
        .first()
    ):
        batch_id = _apply_stage(table, staged, oldest_stage.stage_id)
        source_stage_id = F.when(F.col("batch_id") == batch_id, oldest_stage.stage_id)
    return table.state.read().select(
        *schemas.STATE.names, source_stage_id.alias("stage_id")
    )


@job
def publish_stage_queue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Process all pending stages in order, publish the eligible ones, and report each stage's outcome."""
    root = work_folder(spark, output)
    outcomes = publish_queue(
        create_tracked_state(spark, data_dir, root),
        read_input(spark, data_dir, "staged_changes"),
    )
    report = create_small_dataframe(
        spark,
        outcomes,
        "stage_id string, queue_no long, outcome string, state_rows long",
    )
    return VersionedTable.create_as(report, f"{root}/queue_report").read()


@job
def discard_staged(
    spark: SparkSession,
    data_dir: str,
    *,
    stage_id: str = "job_03",
    older_than: datetime = datetime(2026, 1, 1, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Drop one stage by ID and expire old ones in a copy of the staging table, then count removed and retained rows."""
    staged = read_input(spark, data_dir, "staged_changes")
    staging = StagingTable.create(
        spark, f"{work_folder(spark, output)}/staging", schemas.STATE
    ).import_rows(staged)
    staging.discard([stage_id], older_than)

    before = staged.groupBy("stage_id").agg(F.count("*").alias("rows_before"))
    after = staging.read().groupBy("stage_id").agg(F.count("*").alias("rows_left"))
    outcome = (
        F.when(F.col("rows_left") > 0, "kept")
        .when(F.col("stage_id") == stage_id, "dropped")
        .otherwise("expired")
    )
    counts = (
        before.join(after, "stage_id", "left")
        .fillna({"rows_left": 0})
        .withColumn("outcome", outcome)
    )
    return counts.selectExpr(
        "stage_id", "outcome", "rows_before - rows_left AS rows_removed", "rows_left"
    )
