"""Test jobs on large, skewed and empty input, and check what their query plans scan."""

from __future__ import annotations

import re
from collections import Counter
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sonolake import plans
from sonolake.cli import JOBS
from sonolake.operators import catalog, ordered, scale, segments
from sonolake.runtime import ensure_checkpoint_dir
from sonolake.sinks.tables import Table
from sonolake.sources import store
from tests.brute_force import brute_force
from tests.odd_tables import LONG_RECORDING
from tests.support import (
    assert_same_rows,
    configured,
    collect_tuples,
    run_sql,
    write_tables,
)

NO_BROADCAST_CONF = {
    "spark.sonolake.broadcast_bytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_empty_tables(spark, empty_tables, job):
    assert len(JOBS[job](spark, empty_tables).collect()) == (
        12 if "snapshot" in job else 0
    )


@pytest.mark.parametrize(
    "job",
    [
        "clip_manifest",
        "extract_project_clips",
        "extract_detection_clips",
        "stream_score_recordings",
        "outputs_versus_labels",
        "daily_detection_activity",
        "dropped_clip_audit",
        "iteration_agreement",
        "training_manifest",
        "stream_labeling_activity",
    ],
)
def test_results_match_without_broadcast_or_repartitioning(
    spark, made_up, monkeypatch, job
):
    monkeypatch.setattr(scale, "EVEN_BYTES_PER_CORE", 0)
    monkeypatch.setattr(segments, "PLACES_PER_COPY", 2)
    reference = brute_force(made_up)
    expected = (
        getattr(reference, job)() if hasattr(reference, job) else run_sql(made_up, job)
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert_same_rows(JOBS[job](spark, made_up), expected, 1e-6)


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, capsys):
    df = spark.range(100).selectExpr("id", "array(repeat('x', 100)) AS texts")
    for threshold, is_broadcast in ((20_000, True), (10_000, False)):
        with configured(
            spark,
            NO_BROADCAST_CONF | {"spark.sonolake.broadcast_bytes": str(threshold)},
        ):
            joined_df = spark.range(10).join(scale.broadcast_if_small(df), "id")
            assert ("Broadcast" in get_query_plan(joined_df, capsys)) == is_broadcast


def test_rows_are_counted_when_observation_event_is_dropped(spark, monkeypatch):
    monkeypatch.setattr(scale, "EVENT_WAIT_SECS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    assert scale.materialize_with_size(spark.range(7)).n_rows == 7


def test_reads_exactly_the_requested_files_across_batches(spark, monkeypatch):
    monkeypatch.setattr(store, "MAX_FETCHED_RANGES", 8)
    monkeypatch.setattr(store, "MAX_PATH_RANGES", 3)
    files_df = spark.range(900).selectExpr(
        "concat('/', id % 30, '/', id, '.wav') AS path"
    )
    requested_df = files_df.filter("path LIKE '/%/%1%'")
    batch_sizes = []

    def record_batch_size(batch_df):
        batch_sizes.append(batch_df.count())
        return batch_df

    with configured(spark, NO_BROADCAST_CONF):
        result_df = store.read_requested_files(
            store.RowStore(files_df),
            scale.materialize_with_size(requested_df),
            "path",
            record_batch_size,
        )
    assert_same_rows(result_df, requested_df)
    assert len(batch_sizes) > 1 and sum(batch_sizes) == requested_df.count()


def test_path_range_filter_skips_widest_gaps_between_requested_paths(
    spark, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PATH_RANGES", 2)
    requested_paths = ["/a/1/x", "/a/1/y/deep", "/a/1/z", "/a/3/x", "/c/1/x", "/c/3/x"]

    def make_paths_df(*extra_paths: str | None):
        return spark.range(1).select(
            F.explode(F.lit([*requested_paths, *extra_paths])).alias("path")
        )

    files_df = make_paths_df("/0", "/a/2/x", "/b/2/x", "/d").filter(
        store.build_path_range_filter(make_paths_df(None))
    )
    assert_same_rows(files_df, make_paths_df("/a/2/x"))


@pytest.mark.parametrize(("job", "group_bytes"), [(plans.clip_slices, 1500)])
def test_recording_scans_push_down_path_filters_and_never_shuffle_content(
    spark, lake, capsys, monkeypatch, job, group_bytes
):
    map_recordings = segments._map_recordings
    query_plans = []

    def capture_plan(files, *args, **options):
        query_plans.append(get_query_plan(files, capsys))
        return map_recordings(files, *args, **options)

    monkeypatch.setattr(segments, "_map_recordings", capture_plan)
    monkeypatch.setattr(scale, "MIN_GROUP_BYTES", group_bytes)
    with configured(spark, NO_BROADCAST_CONF):
        job(spark, lake)
    content_scans = [plan for plan in query_plans if "content:binary" in plan]
    assert len(content_scans) > 1
    for plan in content_scans:
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(path,", plan)
        assert not re.search(r"Exchange\nInput .*content", plan)


def test_clip_extraction_distributes_skewed_segment_across_partitions(spark, lake):
    offsets_df = spark.range(20_000).selectExpr(
        f"'/sea/{LONG_RECORDING}' AS source_path", "id / 2000 AS offset_secs"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clips_df = segments.extract_audio_clips(offsets_df, lake.store, 4.0)
        partition_counts = Counter(
            collect_tuples(clips_df.select("n_frames", F.spark_partition_id()))
        )
    assert {n_frames for n_frames, _ in partition_counts} == {2000}
    assert partition_counts.total() == 20_000 and max(partition_counts.values()) < 5000


def test_project_join_distributes_skewed_recording_across_partitions(spark):
    clips_df = spark.range(20_000).selectExpr(
        "string(id DIV 20000) AS file_name",
        "id AS offset_secs",
        "0L AS label_id",
        "0L AS user_id",
    )
    file_projects_df = spark.range(3).selectExpr(
        "string(id) AS file_name", "id AS project_id"
    )
    lookup_df = F.broadcast(spark.range(1).selectExpr("id", "'a name' AS name"))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        joined_df = catalog.join_clips_to_projects(
            clips_df, file_projects_df, lookup_df, lookup_df
        )
        partition_counts = Counter(
            collect_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert (
        partition_counts.total() == 20_000 and max(partition_counts.values()) < 10_000
    )


@pytest.fixture(scope="module")
def intervals() -> pa.Table:
    rng = np.random.default_rng(6)
    starts = rng.integers(-2000, 20_000, 3000) * 2.5
    lengths = rng.choice([0, 5, 20, 40, 2500], 3000, p=[0.1, 0.3, 0.3, 0.298, 0.002])
    return pa.table(
        {"key": rng.integers(0, 2, 3000), "start": starts, "end": starts + lengths}
    )


@pytest.mark.parametrize("rows_per_sort", [10, 1_000_000])
def test_intervals_merge_across_buckets(spark, intervals, monkeypatch, rows_per_sort):
    monkeypatch.setattr(ordered, "ROWS_PER_SORT", rows_per_sort)
    monkeypatch.setattr(ordered, "WIDENING", 4)
    expected = []
    for key, start, end in sorted(collect_tuples(intervals)):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            _, merged_start, merged_end, count, _ = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), count + 1, start))
        else:
            expected.append((key, start, end, 1, start))
    intervals_df = spark.createDataFrame(intervals).selectExpr(
        "*", "1L AS n", "start AS peak"
    )
    assert_same_rows(ordered.merge_intervals(intervals_df, ["key"]), expected)


@pytest.mark.parametrize("longest", [40, 2500])
def test_probes_match_intervals_across_buckets(spark, intervals, longest):
    probes_df = spark.range(-300, 2100).selectExpr(
        "pmod(id, 2) AS key", "id * 25D AS time"
    )
    intervals_df = spark.createDataFrame(intervals).filter(f"end - start <= {longest}")
    result_df = ordered.with_earliest_open_start(
        probes_df, intervals_df, [], longest, kind=["key"]
    )
    keys, starts, ends = np.array(collect_tuples(intervals_df)).T
    expected = []
    for key, time in collect_tuples(probes_df):
        covering_keys = keys[(starts <= time) & (time < ends)]
        expected.append((time, len(covering_keys) > 0, key in covering_keys))
    coverage_df = result_df.selectExpr(
        "time", "(opens <= time) IS TRUE", "(own_opens <= time) IS TRUE"
    )
    assert_same_rows(coverage_df, expected)


@pytest.mark.parametrize(
    "job",
    [
        plans.upload_listing,
        plans.external_upload_counts,
        plans.catalog_store_reconciliation,
    ],
)
def test_listings_never_read_content(spark, lake, capsys, job):
    assert not re.search(
        r"ReadSchema: .*content", get_query_plan(job(spark, lake), capsys)
    )


def test_uses_configured_checkpoint_dir(spark):
    assert ensure_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
