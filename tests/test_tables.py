"""Writes to output tables are atomic, even with concurrent writers or job crashes."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F
from sonolake.runtime import run_concurrently, create_literal_df
from sonolake.sinks.tables import MicroBatch, Table
from tests.support import (
    assert_same_rows,
    collect_tuples,
    stopping_at,
    crash_before_commit,
)


@pytest.fixture
def frame(spark):
    def build_df(*rows):
        records = [{"id": key, "status": status} for key, status in rows]
        return create_literal_df(spark, records, "id bigint, status string")

    return build_df


@pytest.fixture
def table(spark, tmp_path, frame):
    return Table(
        spark, str(tmp_path), "unknown_statuses", lambda: frame((1, "a"), (2, "b"))
    )


def test_replace_deletes_only_existing_rows_with_matching_keys(table, frame):
    table.replace(frame((1, None)).select("id"), frame((1, "c"), (1, "c")))
    assert_same_rows(table.read(), [(1, "c"), (1, "c"), (2, "b")])
    table.replace(frame((1, None)).select("id"), frame())
    table.append(frame((1, "d")))
    assert_same_rows(table.read(), [(1, "d"), (2, "b")])


def test_uncommitted_write_is_not_visible(table, frame):
    with crash_before_commit("unknown_statuses"):
        table.replace(frame((1, None)).select("id"), frame((1, "c")))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_read_recovers_write_that_crashed_after_commit(table, frame):
    with stopping_at(Table, "_reveal"):
        table.append(frame((3, "c")))
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_reads_have_snapshot_isolation(table, frame):
    table.upsert(frame((2, "c"), (3, "d")), ["id"])
    snapshot_df = table.read()
    table.overwrite(frame((9, "z")))
    assert_same_rows(snapshot_df, [(1, "a"), (2, "c"), (3, "d")])
    assert_same_rows(table.read(), [(9, "z")])


def test_append_missing_and_micro_batch_append_are_idempotent(table, frame):
    for _ in range(2):
        table.append_missing(frame((1, "a"), (3, None), (3, None)), ["id", "status"])
        table.append(frame((4, "streamed")), MicroBatch("stream", 0))
    assert_same_rows(
        table.read(),
        [(1, "a"), (1, "a"), (2, "b"), (3, None), (3, None), (4, "streamed")],
    )


def test_concurrent_appends_lose_no_rows(spark, table, frame):
    run_concurrently(
        spark, *(partial(table.append, frame((key, "new"))) for key in range(3, 9))
    )
    assert sorted(key for key, _ in collect_tuples(table.read())) == list(range(1, 9))


def test_only_one_concurrent_update_matches_the_row(spark, table):
    updates = [
        partial(table.update, {"status": F.lit(status)}, "status = 'a'")
        for status in "wxyz"
    ]
    updated_rows = [
        row
        for result in run_concurrently(spark, *updates)
        for row in collect_tuples(result)
    ]
    assert len(updated_rows) == 1
    assert_same_rows(table.read(), [*updated_rows, (2, "b")])


def test_concurrent_replaces_on_new_table_leave_one_row(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), "unknown_statuses")
    replacements = [frame((1, status)) for status in "xyz"]
    run_concurrently(
        spark, *(partial(table.replace, df.select("id"), df) for df in replacements)
    )
    assert table.read().count() == 1


def test_commits_work_without_hard_links(table, frame, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError

    monkeypatch.setattr("os.link", raise_permission_error)
    table.append(frame((3, "c")))
    table.upsert(frame((3, "d")), ["id"])
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "d")])


def test_compaction_preserves_concurrent_upsert(table, frame, monkeypatch):
    table.append(frame((3, "c")))
    write_rows = table._write_rows

    def write_with_concurrent_upsert(area, df):
        if area == "base":
            table.upsert(frame((1, "late"), (3, "late")), ["id"])
        return write_rows(area, df)

    monkeypatch.setattr(table, "_write_rows", write_with_concurrent_upsert)
    assert table.compact() == 1
    assert_same_rows(table.read(), [(1, "late"), (2, "b"), (3, "late")])


def test_tables_can_be_queried_with_sql(spark, lake, frame):
    lake.table("unknown_statuses").overwrite(frame((1, "odd")))
    lake.create_views("unknown_statuses", "annotators")
    joined_df = spark.sql(
        "SELECT status, name FROM unknown_statuses JOIN annotators USING (id)"
    )
    assert collect_tuples(joined_df) == [("odd", "Ada")]
