"""Lifecycle stages and status transitions of model iterations."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions.times import utc_literal, utc_now


class Stage(NamedTuple):
    """A job, its prerequisite (``needs``) and the iteration status before, during and after it."""

    job: str
    ready: str
    active: str
    done: str
    needs: str


class IterationFailed(RuntimeError):
    """Raised when an iteration does not meet its job's prerequisite."""

    def __init__(self, iteration_id: int, stage: Stage) -> None:
        super().__init__(f"Iteration {iteration_id} lacks {stage.needs}")


TRAIN = Stage(
    "train", "ready_to_train", "training", "trained", "examples of two classes"
)
RUN = Stage("run", "ready_to_run", "running", "finished", "a usable saved model")
STAGES = {stage.job: stage for stage in (TRAIN, RUN)}
STATUSES = (
    "labeling",
    TRAIN.ready,
    TRAIN.active,
    TRAIN.done,
    RUN.ready,
    RUN.active,
    RUN.done,
)


def with_project_id(
    model_iterations: DataFrame, ml_models: DataFrame, projects: DataFrame
) -> DataFrame:
    """Rename ``id`` to ``iteration_id`` and add ``project_id``, null if it cannot be resolved."""
    return (
        model_iterations.withColumnRenamed("id", "iteration_id")
        .join(
            ml_models.selectExpr("id AS model_id", "project_id AS owner"),
            "model_id",
            "left",
        )
        .join(
            projects.selectExpr("id AS project_id"),
            F.expr("owner = project_id"),
            "left",
        )
        .drop("owner")
    )


def get_ready_iterations(model_iterations: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` ready iterations, longest waiting first, with their next ``job``."""
    job = map_status({stage.ready: stage.job for stage in STAGES.values()})
    return (
        model_iterations.filter(F.col("status").isin(TRAIN.ready, RUN.ready))
        .select("id", "model_id", "status", "updated", job.alias("job"))
        .orderBy("updated", "id")
        .limit(limit)
    )


def build_status_update(
    status: Column | str, updated_at: datetime | None = None
) -> dict[str, Column]:
    """Build the column assignments for a status change. ``updated_at`` defaults to now."""
    return {"status": F.lit(status), "updated": utc_literal(updated_at or utc_now())}


def map_status(mapping: Mapping[str, str]) -> Column:
    """Look up each row's ``status`` in ``mapping``, returning null if it is not listed."""
    return F.coalesce(
        *(F.when(F.col("status") == status, value) for status, value in mapping.items())
    )
