"""Tests for claiming iterations and recovering from job failures and crashes."""

from __future__ import annotations

from functools import partial

import pytest

from sonolake import plans
from sonolake.plans import dispatch
from sonolake.runtime import run_concurrently
from tests.brute_force import brute_force
from tests.odd_tables import RUNNABLE, TRAINABLE
from tests.support import (
    get_appended_outputs,
    assert_same_rows,
    output_folder,
    collect_tuples,
    get_iteration_statuses,
    stopping_at,
    crash_before_commit,
)


@pytest.fixture
def worked_on(monkeypatch) -> list[int]:
    """Stub jobs to record their iteration IDs and succeed, unless they include iteration 4."""
    processed_ids = []

    def fake_run_job(lake, stage, ids):
        assert {get_iteration_statuses(lake)[iteration_id] for iteration_id in ids} == {
            stage.active
        }
        if 4 in ids:
            raise OSError("made up for the test")
        processed_ids.extend(ids)
        return dict.fromkeys(ids, dispatch._JobResult(1, None))

    monkeypatch.setattr(dispatch, "_run_job", fake_run_job)
    return processed_ids


def test_concurrent_dispatchers_claim_distinct_iterations(spark, lake, worked_on):
    run_concurrently(spark, *[partial(plans.dispatch_next_iteration, spark, lake)] * 3)
    assert sorted(worked_on) == [1, 2, 3]


@pytest.mark.parametrize("turns_at_once", [1, 16])
def test_failed_turn_does_not_abort_other_turns(spark, lake, worked_on, turns_at_once):
    turns = plans.drain_iteration_queue(spark, lake, turns_at_once=turns_at_once)
    expected_statuses = ["trained", "finished", "trained", "running", "finished"]
    assert_same_rows(turns.select("turn", "status"), enumerate(expected_statuses, 1))
    assert sorted(worked_on) == [1, 2, 3, 5]
    assert (
        "made up"
        in lake.read("dispatch_turns").filter("iteration_id = 4").first().error
    )
    assert plans.drain_iteration_queue(spark, lake).isEmpty()
    assert plans.dispatch_next_iteration(spark, lake).filter("dispatched").isEmpty()


def test_restarted_drain_does_not_skip_or_repeat_turns(spark, lake, worked_on):
    with stopping_at(dispatch, "_run_job", lambda lake, stage, ids: 3 in ids):
        plans.drain_iteration_queue(spark, lake, turns_at_once=2)
    turns = plans.drain_iteration_queue(spark, lake)
    assert_same_rows(
        turns.select("turn", "iteration_id"), [(n, n) for n in range(1, 6)]
    )
    assert sorted(worked_on) == [1, 2, 3, 5]
    assert lake.read("dispatch_turns").count() == 5


@pytest.mark.parametrize(
    ("table", "skipped"),
    [("model_iterations", 2), ("dispatch_turns", 1), ("model_iterations", 3)],
)
def test_turns_are_logged_exactly_once_regardless_of_crash_point(
    spark, lake, worked_on, table, skipped
):
    with crash_before_commit(table, skipped):
        plans.drain_iteration_queue(spark, lake, turns_at_once=1)
    turns = collect_tuples(plans.drain_iteration_queue(spark, lake))
    assert sorted(row[:2] for row in turns) == [(n, n) for n in range(1, 6)]
    assert {(row[1], row[3]) for row in turns} < set(
        get_iteration_statuses(lake).items()
    )
    assert worked_on.count(RUNNABLE) == 1 + (table == "dispatch_turns")


def test_drain_writes_all_job_outputs(spark, lake, made_up):
    plans.drain_iteration_queue(spark, lake)
    reference = brute_force(made_up)
    assert_same_rows(
        get_appended_outputs(lake), reference.score_project_recordings(), 1e-6
    )
    assert lake.read("training_examples").count() == len(reference.examples())
    for name in ("weights.json", "evaluation.json", "eval.txt"):
        assert (output_folder(lake) / f"iterations/{TRAINABLE}/{name}").exists()
