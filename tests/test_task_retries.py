"""Results are unchanged when tasks fail after processing their input and are retried."""

from __future__ import annotations

import pytest
from sonolake.cli import JOBS
from tests.brute_force import brute_force
from tests.support import assert_same_rows, fail_first_task_attempts


@pytest.mark.parametrize("job", ["extract_project_clips"])
def test_task_retries_do_not_change_results(spark, made_up, monkeypatch, job):
    fail_first_task_attempts(monkeypatch)
    assert_same_rows(
        JOBS[job](spark, made_up), getattr(brute_force(made_up), job)(), 1e-6
    )
