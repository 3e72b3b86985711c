"""Streaming jobs: rows arrive in several files and batches, the stream is
stopped and restarted, and the result equals the batch job."""

import duckdb
import pyarrow.parquet as pq
import pytest

from panelspark.plans import ingest, streams
from panelspark.streaming import payloads as SP
from panelspark.streaming import release as SR
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows


def split_by(tables, name, order, parts, dest):
    """Writes a table as ``parts`` files in ``order`` (arrival order), made up for the test."""
    t = duckdb.sql(f"SELECT * FROM read_parquet('{data_root()}/{tables}/{name}.parquet') ORDER BY {order}").arrow()
    t = t.read_all() if hasattr(t, "read_all") else t
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        files.append((path, t.slice(i * step, step)))
    return files


def land(files, upto):
    for path, chunk in files[:upto]:
        pq.write_table(chunk, path)


def test_release_stream_survives_restart(spark, scratch):
    import tempfile

    tables = "odd"
    est_src, line_src = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    est_files = split_by(tables, "crime_estimates", "loaded_at", 3, est_src)
    line_files = split_by(tables, "release_lines", "released_at, file_name, line_no", 4, line_src)
    paths = SR.ReleasePaths(tempfile.mkdtemp(dir=scratch))
    land(est_files, 1)
    land(line_files, 2)
    for q in SR.start_release_streams(spark, est_src, line_src, paths, max_files_per_trigger=1):
        q.awaitTermination()
    land(est_files, 3)
    land(line_files, 4)
    for q in SR.start_release_streams(spark, est_src, line_src, paths, max_files_per_trigger=1):
        q.awaitTermination()
    expected = ingest.apply_release_upsert(spark, f"{data_root()}/{tables}")
    assert_same_rows(rows(SR.read_merged(spark, paths).collect()), rows(expected.collect()))
    from panelspark.session import dataset_output, latest

    batch_quarantine = latest(spark, dataset_output(spark, f"{data_root()}/{tables}", "quarantine", "release_lines"))
    assert_same_rows(rows(SR.read_quarantine(spark, paths).collect()), rows(batch_quarantine.collect()))


def test_payload_stream_survives_restart(spark, scratch):
    import tempfile

    src = tempfile.mkdtemp(dir=scratch)
    files = split_by("odd", "payloads", "fetched_at", 3, src)
    out, ck = tempfile.mkdtemp(dir=scratch) + "/decoded", tempfile.mkdtemp(dir=scratch)
    land(files, 1)
    SP.start_payload_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    land(files, 3)
    SP.start_payload_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    SP.start_payload_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    expected = ingest.decode_export_payloads(spark, f"{data_root()}/odd")
    assert_same_rows(rows(SP.read_decoded(spark, out).collect()), rows(expected.collect()))


@pytest.mark.parametrize(
    "job, batch_job, table",
    [
        (streams.stream_decode_payloads, ingest.decode_export_payloads, ("payloads", "fetched_at")),
    ],
)
def test_jobs_go_on_in_their_run_folder(spark, scratch, job, batch_job, table):
    import os
    import tempfile

    name, order = table
    data, run_dir = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    os.mkdir(f"{data}/{name}.parquet")
    files = split_by("odd", name, order, 3, f"{data}/{name}.parquet")
    land(files, 2)
    assert_same_rows(rows(job(spark, data, run_dir).collect()), rows(batch_job(spark, data).collect()))
    pq.write_table(files[2][1], files[2][0])
    assert_same_rows(rows(job(spark, data, run_dir).collect()), rows(batch_job(spark, data).collect()))
    # The second call read the new file alone, as a batch of its own.
    offsets = [f for f in os.listdir(next(d for d, _, _ in os.walk(run_dir) if d.endswith("/offsets"))) if f.isdigit()]
    assert sorted(offsets) == ["0", "1"]


def test_unfinished_batches_are_skipped(spark, scratch):
    import os
    import tempfile

    from panelspark.streaming import changelog

    root, key = tempfile.mkdtemp(dir=scratch), ("year", "area_code")
    for batch, value in enumerate((1, 2)):
        df = spark.createDataFrame([(2000, "A", value)], "year int, area_code string, v int")
        changelog.write_snapshot(df, root, batch, key, [2000])
    read = lambda: [changelog.read_snapshots(spark, root).first().v, changelog.current(spark, root, key).first().v]
    assert read() == [2, 2]
    os.remove(f"{root}/batch_id=1/_SUCCESS")  # as if the write had stopped half-way
    assert read() == [1, 1]
