"""Jobs that modify shared tables must not lose or duplicate rows on reruns or crashes."""

from __future__ import annotations

import json

import pytest

from sonolake import plans
from tests.odd_tables import at, make_stored_file
from tests.support import (
    assert_same_rows,
    collect_tuples,
    run_sql,
    get_iteration_statuses,
    crash_before_commit,
    write_tables,
)


def new_rows(result) -> list[tuple]:
    return [row[:-1] for row in collect_tuples(result) if row[-1]]


def test_score_document_must_be_single_array_with_object_scores(spark, tmp_path):
    # These malformed documents are synthetic test data.
    entry = '{"label_id": 1, "probability": 0.9}'
    valid_doc = f'[{{"offset": 0, "scores": [{entry}]}}]'
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        ",[]",
        '],"x":[1',
        "]",
        " junk",
        ',"value":[]',
    ]
    quoted_doc = (
        f'[{{"a\\"": "b", "offset": 0, "scores": [{json.dumps(entry)}, 7, {entry}]}}]'
    )
    documents = [
        prefix + suffix for prefix in ("[]", valid_doc) for suffix in suffixes
    ] + [f" {valid_doc}\n", quoted_doc]
    files = [
        make_stored_file(f"/iterations/1/scores/{i:02}.json", text)
        for i, text in enumerate(documents)
    ]
    audit_df = plans.score_document_audit(
        spark, write_tables(tmp_path, {"stored_files": files})
    )
    actual = collect_tuples(
        audit_df.sort("file_name").select("state", "n_scores", "n_skipped")
    )
    assert actual == [("malformed", 0, 0)] * 14 + [("ok", 1, 0), ("ok", 1, 2)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("append_model_outputs", "model_outputs"),
        ("replace_iteration_outputs", "model_outputs"),
    ],
)
def test_job_is_atomic_and_idempotent(spark, lake, made_up, job, table):
    before = collect_tuples(lake.read(table))
    with crash_before_commit(table):
        getattr(plans, job)(spark, lake)
    assert_same_rows(lake.read(table), before)
    getattr(plans, job)(spark, lake)
    assert_same_rows(getattr(plans, job)(spark, lake), run_sql(made_up, job))


def test_deduplication_and_quarantine_are_idempotent(spark, lake):
    n_rows = lake.read("model_outputs").count()
    with crash_before_commit("model_outputs"):
        plans.dedupe_model_outputs(spark, lake)
    first_run = collect_tuples(plans.dedupe_model_outputs(spark, lake))
    assert_same_rows(
        plans.dedupe_model_outputs(spark, lake), [(*row[:-1], 1) for row in first_run]
    )
    assert_same_rows(lake.read("model_outputs"), [row[:-1] for row in first_run])
    assert (
        sum(row[-1] for row in first_run) + lake.read("quarantined_outputs").count()
        == n_rows
    )


def test_requeue_is_idempotent_and_updates_only_status_and_timestamp(spark, lake):
    before = collect_tuples(lake.read("model_iterations").drop("status", "updated"))
    assert plans.requeue_stuck_iterations(spark, lake).filter("requeued").count() == 3
    assert plans.requeue_stuck_iterations(spark, lake).filter("requeued").isEmpty()
    later_df = plans.requeue_stuck_iterations(
        spark, lake, checked_at=at(78), limit_hours=1
    )
    assert collect_tuples(later_df.filter("requeued")) == [
        (7, "training", "ready_to_train", at(78), True)
    ]
    assert_same_rows(lake.read("model_iterations").drop("status", "updated"), before)


def test_only_accurate_models_are_queued_to_run(spark, lake):
    before = get_iteration_statuses(lake)
    plans.queue_trained_iterations(spark, lake, min_accuracy=90)
    assert get_iteration_statuses(lake) == before | {16: "ready_to_run"}
