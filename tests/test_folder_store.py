"""The folder-backed file store behaves the same as the table-backed store."""

from __future__ import annotations

import pytest

from sonolake import Lake, plans
from sonolake.cli import JOBS
from sonolake.operators import segments
from sonolake.sources.store import FolderStore
from tests import odd_tables
from tests.brute_force import brute_force
from tests.support import (
    assert_same_rows,
    is_valid_filesystem_path,
    collect_tuples,
    run_sql,
    make_tone,
    make_wav,
    write_tables,
)


@pytest.fixture(scope="module")
def both_stores(spark, tmp_path_factory):
    tables = odd_tables.build_input_tables()
    tables["stored_files"] = [
        row for row in tables["stored_files"] if is_valid_filesystem_path(row[0])
    ]
    wav_bytes = make_wav(make_tone(100, 5, 500), 500)
    hidden_or_empty_files = {
        "_a.wav": wav_bytes,
        ".wav": wav_bytes,
        "_old/a.wav": wav_bytes,
        "0.wav": b"",
    }
    for name, content in hidden_or_empty_files.items():
        tables["stored_files"].append(
            odd_tables.make_stored_file(f"/deep/down/below/{name}", content)
        )
        tables["audio_files"].append(("/deep/down/below", name, "A"))
    non_canonical_dirs = [
        "/deep//down/below",
        "/deep/../deep/down/below",
        "deep/down/below",
        "/deep\0",
    ]
    for i, folder in enumerate(non_canonical_dirs):
        tables["stored_files"].append(
            odd_tables.make_stored_file(f"/deep/down/below/{i}a.wav", wav_bytes)
        )
        tables["audio_files"].append((folder, f"{i}a.wav", "A"))
    folder = write_tables(tmp_path_factory.mktemp("both"), tables)
    brute_force(folder).write_store(folder / "raw files")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        "stream_score_recordings",
        "catalog_store_reconciliation",
        "stream_publish_scores",
    ],
)
def test_results_match_table_store(spark, both_stores, monkeypatch, job):
    monkeypatch.setattr(segments, "PART_BYTES", 10_000)
    monkeypatch.setattr(segments, "SPANS_PER_ROW_IN_FOLDER", 4)
    reference = brute_force(both_stores)
    expected = (
        getattr(reference, job)()
        if hasattr(reference, job)
        else run_sql(both_stores, job)
    )
    lake = Lake(spark, both_stores, files=both_stores / "raw files")
    assert_same_rows(JOBS[job](spark, lake), expected, 1e-6)


@pytest.mark.parametrize("job", ["clip_slices"])
def test_recordings_are_opened_without_listing_the_store(
    spark, both_stores, monkeypatch, job
):
    listed_prefixes = set()
    original_below = FolderStore.below
    monkeypatch.setattr(
        FolderStore,
        "below",
        lambda *args: listed_prefixes.add(args[1]) or original_below(*args),
    )
    lake = Lake(spark, both_stores, files=both_stores / "raw files")
    assert_same_rows(
        JOBS[job](spark, lake), getattr(brute_force(both_stores), job)(), 1e-6
    )
    assert listed_prefixes <= {"/iterations/"}


def test_hadoop_only_filesystem_is_read_through_spark(spark, both_stores):
    mount_key = "fs.viewfs.mounttable.mounted.link./all"
    spark._jsc.hadoopConfiguration().set(mount_key, both_stores.as_uri())
    lake = Lake(spark, both_stores, files="viewfs://mounted/all/raw files")
    assert_same_rows(
        plans.clip_slices(spark, lake), brute_force(both_stores).clip_slices()
    )


def test_extracts_clip_from_recording_exceeding_row_size_limit(spark, tmp_path):
    n_bytes = 3_000_000_000
    store_dir = tmp_path / "store"
    (store_dir / "sea").mkdir(parents=True)
    with open(store_dir / "sea/huge.wav", "wb") as sparse_file:
        sparse_file.write(make_wav([], 1000)[:40] + n_bytes.to_bytes(4, "little"))
        sparse_file.seek(44 + n_bytes - 2000)
        sparse_file.write((2**14).to_bytes(2, "little") * 1000)
    tables = {
        "audio_files": [("/sea", "huge.wav", "A")],
        "labeled_clips": [odd_tables.clip("huge.wav", 1_499_999.0)],
    }
    slices_df = plans.clip_slices(
        spark, Lake(spark, write_tables(tmp_path, tables), files=store_dir)
    )
    assert collect_tuples(slices_df) == [
        ("/sea/huge.wav", 1_499_999.0, 1_499_999_000, 1000, 0.5, 0.5)
    ]
