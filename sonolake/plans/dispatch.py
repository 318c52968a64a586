"""The iteration queue: claim the next iteration, run its job and advance its status."""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.functions.times import utc_literal, utc_now
from sonolake.lake import LakeSource, Lake
from sonolake.operators import iterations
from sonolake.operators.iterations import (
    RUN,
    STAGES,
    TRAIN,
    IterationFailed,
    Stage,
    build_status_update,
)
from sonolake.plans import inputs
from sonolake.plans.scoring import Runs, run_scoring
from sonolake.plans.training import run_training
from sonolake.runtime import run_concurrently, create_literal_df
from sonolake.schemas import OUTPUT_TABLES

log = logging.getLogger(__name__)

_READY_TO_ACTIVE_STATUS = {stage.ready: stage.active for stage in STAGES.values()}
_ACTIVE_TO_READY_STATUS = {stage.active: stage.ready for stage in STAGES.values()}


class _Claim(NamedTuple):
    """A claimed iteration. ``started`` is the ``updated`` timestamp set by the claim."""

    dispatch_id: str
    turn: int
    iteration_id: int
    job: str
    queued: datetime
    started: datetime


class _JobResult(NamedTuple):
    """The number of examples or full blocks processed for an iteration, and the error, if any."""

    n_items: int
    error: str | None


def next_ready_iteration(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Return the iteration that would be dispatched next, without claiming it."""
    return iterations.get_ready_iterations(
        Lake.of(spark, data).read("model_iterations"), 1
    )


def dispatch_next_iteration(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Claim the longest-waiting ready iteration, train or run it, and advance its status.

    This is the entry point for schedulers. The claim is persisted before any work starts, so
    concurrent calls cannot claim the same iteration. On failure the iteration stays in training or
    running, and the error is logged in ``dispatch_turns``. Returns the old and new status of every
    iteration.
    """
    lake = Lake.of(spark, data)
    claims = _claim_next(lake, 1, uuid.uuid4().hex, first_turn=1)
    _process_claims(lake, claims)
    is_dispatched = F.lit(False)
    old_status = F.col("status")
    if claims:
        is_dispatched = F.col("id") == claims[0].iteration_id
        old_status = F.when(is_dispatched, STAGES[claims[0].job].ready).otherwise(
            old_status
        )
    return lake.read("model_iterations").select(
        "id",
        old_status.alias("old_status"),
        "status",
        is_dispatched.alias("dispatched"),
    )


def drain_iteration_queue(
    spark: SparkSession, data: LakeSource = None, *, turns_at_once: int = 16
) -> DataFrame:
    """Dispatch iterations until the queue is empty and return the dispatch log.

    The ``turns_at_once`` longest-waiting iterations are claimed as a batch and share the expensive
    audio scan, but succeed or fail independently. A restart resumes an interrupted drain: it
    completes unfinished turns under their original numbers, skips finished ones, and returns the
    full log. Only one drain should run at a time.
    """
    lake = Lake.of(spark, data)
    dispatch_id, next_turn = _resume_drain(lake)
    while claims := _claim_next(
        lake, turns_at_once, dispatch_id, next_turn, resumable=True
    ):
        _process_claims(lake, claims)
        next_turn = claims[-1].turn + 1
    _save_claims(lake, [])
    turns = lake.read("dispatch_turns").filter(F.col("dispatch_id") == dispatch_id)
    return turns.select("turn", "iteration_id", "job", "status", "n_items")


def requeue_stuck_iterations(
    spark: SparkSession,
    data: LakeSource = None,
    *,
    checked_at: datetime | None = None,
    limit_hours: float = 24.0,
) -> DataFrame:
    """Requeue iterations left in training or running by a failed or interrupted job.

    An iteration is stuck if it was last updated more than ``limit_hours`` before ``checked_at``,
    which defaults to the latest update of any iteration. Returns the old and new status of every
    iteration.
    """
    table = Lake.of(spark, data).table("model_iterations")
    checked_at = (
        checked_at or table.read().agg(F.max("updated")).first()[0] or utc_now()
    )
    is_stale = F.col("updated") < utc_literal(checked_at - timedelta(hours=limit_hours))
    requeued = table.update(
        build_status_update(iterations.map_status(_ACTIVE_TO_READY_STATUS), checked_at),
        where=F.col("status").isin(*_ACTIVE_TO_READY_STATUS) & is_stale,
    )
    old_status = iterations.map_status(_READY_TO_ACTIVE_STATUS)
    return (
        table.read()
        .join(requeued.select("id", old_status.alias("was")), "id", "left")
        .selectExpr(
            "id",
            "coalesce(was, status) AS old_status",
            "status",
            "updated",
            "was IS NOT NULL AS requeued",
        )
    )


def queue_trained_iterations(
    spark: SparkSession,
    data: LakeSource = None,
    *,
    iteration_id: int | None = None,
    min_accuracy: float | None = None,
) -> DataFrame:
    """Queue trained iterations for scoring, a step otherwise done manually after review.

    Only iterations that have a usable saved model and meet ``min_accuracy``, if given, become
    ``ready_to_run``. Returns their ids and new status.
    """
    lake = Lake.of(spark, data)
    models = inputs.load_usable_models(
        lake, inputs.iterations(lake, TRAIN.done, iteration_id)
    )
    runnable = models.for_join.selectExpr("iteration_id AS id")
    is_eligible = F.col("status") == TRAIN.done
    if min_accuracy is not None:
        is_eligible &= F.col("accuracy").between(min_accuracy, 100)
    queued = lake.table("model_iterations").update(
        build_status_update(RUN.ready), is_eligible, using=runnable
    )
    return queued.select("id", "status")


def _resume_drain(lake: Lake) -> tuple[str, int]:
    """Finish any interrupted drain's pending claims and return the dispatch id and next turn."""
    saved_claims = [_Claim(*row) for row in lake.read("drain_claims").collect()]
    if not saved_claims:
        return uuid.uuid4().hex, 1
    same_dispatch = F.col("dispatch_id") == saved_claims[0].dispatch_id
    ids = [claim.iteration_id for claim in saved_claims]
    states = (
        lake.read("model_iterations")
        .filter(F.col("id").isin(ids))
        .select("id", "updated")
    )
    updated_by_id = dict(states.collect())
    active_claims = [
        claim
        for claim in saved_claims
        if updated_by_id.get(claim.iteration_id) == claim.started
    ]
    logged_turns = lake.read("dispatch_turns").filter(
        same_dispatch & F.col("iteration_id").isin(ids)
    )
    errors = dict(logged_turns.select("turn", "error").collect())
    _advance_statuses(
        lake,
        [
            claim
            for claim in active_claims
            if claim.turn in errors and not errors[claim.turn]
        ],
    )
    _process_claims(
        lake, sorted(claim for claim in active_claims if claim.turn not in errors)
    )
    last_turn = (
        lake.read("dispatch_turns").filter(same_dispatch).agg(F.max("turn")).first()[0]
    )
    return saved_claims[0].dispatch_id, (last_turn or 0) + 1


def _save_claims(lake: Lake, claims: Sequence[_Claim]) -> None:
    claims_df = create_literal_df(
        lake.spark, map(_Claim._asdict, claims), OUTPUT_TABLES["drain_claims"]
    )
    lake.table("drain_claims").overwrite(claims_df)


def _claim_next(
    lake: Lake,
    limit: int,
    dispatch_id: str,
    first_turn: int,
    *,
    resumable: bool = False,
) -> list[_Claim]:
    """Claim up to ``limit`` iterations from the head of the queue, or none if it is empty."""
    table = lake.table("model_iterations")
    while ready_rows := iterations.get_ready_iterations(table.read(), limit).collect():
        now, numbered_rows = utc_now(), enumerate(ready_rows, first_turn)
        candidates = [
            _Claim(dispatch_id, turn, row.id, row.job, row.updated, now)
            for turn, row in numbered_rows
        ]
        if resumable:
            _save_claims(lake, candidates)
        still_ready = " OR ".join(
            f"id = {row.id} AND status = '{row.status}'" for row in ready_rows
        )
        status_update = build_status_update(
            iterations.map_status(_READY_TO_ACTIVE_STATUS), now
        )
        claimed_ids = {
            row.id
            for row in table.update(status_update, still_ready).select("id").collect()
        }
        if claimed_ids:
            return [claim for claim in candidates if claim.iteration_id in claimed_ids]
    return []


def _process_claims(lake: Lake, claims: Sequence[_Claim]) -> None:
    """Group claims by stage and run the training and scoring stages concurrently."""
    claims_by_stage = defaultdict(list)
    for claim in claims:
        claims_by_stage[STAGES[claim.job]].append(claim)
    run_concurrently(
        lake.spark,
        *(partial(_run_stage, lake, *job) for job in claims_by_stage.items()),
    )


def _run_stage(lake: Lake, stage: Stage, claims: Sequence[_Claim]) -> None:
    """Run a stage for the claimed iterations, log every turn, and advance those that succeeded.

    The log is written first because a restart can recover the statuses from it, but not vice versa.
    """
    results = _run_with_failure_isolation(
        lake, stage, [claim.iteration_id for claim in claims]
    )
    log_entries = []
    for claim in claims:
        result = results[claim.iteration_id]
        status = stage.active if result.error else stage.done
        if result.error:
            log.warning(
                "Iteration %d stays %s: %s", claim.iteration_id, status, result.error
            )
        else:
            log.info("Iteration %d is %s", claim.iteration_id, status)
        log_entries.append(
            {"ended": utc_now(), "status": status} | claim._asdict() | result._asdict()
        )
    log_df = create_literal_df(lake.spark, log_entries, OUTPUT_TABLES["dispatch_turns"])
    lake.table("dispatch_turns").append(log_df)
    _advance_statuses(
        lake, [claim for claim in claims if not results[claim.iteration_id].error]
    )


def _advance_statuses(lake: Lake, claims: Sequence[_Claim]) -> None:
    for stage in {STAGES[claim.job] for claim in claims}:
        ids = [claim.iteration_id for claim in claims if claim.job == stage.job]
        still_claimed = F.col("id").isin(ids) & (F.col("status") == stage.active)
        lake.table("model_iterations").update(
            build_status_update(stage.done), still_claimed
        )


def _run_with_failure_isolation(
    lake: Lake, stage: Stage, ids: Sequence[int]
) -> dict[int, _JobResult]:
    """Run ``ids`` as one batch. If it raises, retry each individually to isolate the failure."""
    try:
        return _run_job(lake, stage, ids)
    except Exception as error:
        log.exception("Could not %s iterations %s", stage.job, ids)
        if len(ids) == 1:
            return {ids[0]: _JobResult(0, f"{type(error).__name__}: {error}")}
    return {key: _run_with_failure_isolation(lake, stage, [key])[key] for key in ids}


def _run_job(lake: Lake, stage: Stage, ids: Sequence[int]) -> dict[int, _JobResult]:
    iterations_df = inputs.get_iterations_by_id(lake, ids)
    if stage == TRAIN:
        examples, *_, succeeded = run_training(lake, iterations_df)
        item_counts = examples.selectExpr("iteration_id", "1 AS n")
    else:
        runs = Runs.of(lake, iterations_df)
        _, files = run_scoring(lake, runs)
        item_counts = files.selectExpr("iteration_id", "n_full_blocks AS n")
        succeeded = runs.models
    totals = (
        item_counts.unionByName(
            succeeded.rows.selectExpr("iteration_id", "true AS succeeded"), True
        )
        .groupBy("iteration_id")
        .agg(F.expr("zeroifnull(sum(n))"), F.expr("any(succeeded)"))
    )
    results = {key: _JobResult(0, str(IterationFailed(key, stage))) for key in ids}
    for key, n_items, has_succeeded in totals.collect():
        results[key] = _JobResult(
            n_items, None if has_succeeded else results[key].error
        )
    return results
