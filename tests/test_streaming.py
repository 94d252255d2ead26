"""Streaming jobs give the same final result for any batch boundaries and
across a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpusflow.operators import runs as R
from corpusflow.operators.ingest import accepted_records
from corpusflow.sources.tables import SCHEMAS, read_table, table_path
from corpusflow.streaming import ingest_stream, request_streams, run_updates_stream
from corpusflow.streaming import jobs as stream_jobs


def split_table(src: str, parts: int, order=None) -> str:
    """Copy a table into ``parts`` files in row order (or a given row order)."""
    table = pq.read_table(src)
    if order is not None:
        table = table.take(order)
    folder = tempfile.mkdtemp(prefix="stream-src-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def stream_of(spark, folder, name, per_batch=1):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", per_batch)
            .parquet(folder))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sf(small_dir):
    return os.path.join(os.path.dirname(small_dir), "sf0.01")


def test_volume_windows_independent_of_batches(spark, sf):
    results = []
    for parts in (1, 4):
        folder = split_table(table_path(sf, "classify_requests"), parts)
        out = tempfile.mkdtemp(prefix="vol-")
        request_streams.run_volume_stream(stream_of(spark, folder, "classify_requests"), out,
                                          f"{out}/cp").awaitTermination()
        final = rows(request_streams.final_windows(spark, out))
        assert len({r[0] for r in final}) == len(final)
        results.append(rows(request_streams.window_counts(spark, out, read_table(spark, sf, "classify_requests"))))
    assert results[0] == results[1]
    assert results[0] == rows(request_streams.hourly_volume_batch(read_table(spark, sf, "classify_requests")))
    assert sum(r[2] for r in results[0]) == read_table(spark, sf, "classify_requests").count()


def test_run_updates_late_and_repeated_deliveries(spark, sf):
    n = pq.read_table(table_path(sf, "run_updates")).num_rows
    order = list(range(n))[::-1] + list(range(0, n, 7))
    folder = split_table(table_path(sf, "run_updates"), 5, order)
    state = tempfile.mkdtemp(prefix="state-")
    run_updates_stream.run_updates_stream(stream_of(spark, folder, "run_updates"), f"{state}/s",
                                          f"{state}/cp").awaitTermination()
    runs = read_table(spark, sf, "pipeline_runs")
    got = run_updates_stream.current_runs(runs, f"{state}/s")
    want = R.merge_run_updates(runs, read_table(spark, sf, "run_updates"))
    assert rows(got) == rows(want)


def test_run_updates_restart_repeats_nothing(spark, sf):
    src = split_table(table_path(sf, "run_updates"), 4)
    live = tempfile.mkdtemp(prefix="live-")
    state = tempfile.mkdtemp(prefix="state-")
    files = sorted(os.listdir(src))
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(os.path.join(src, f), os.path.join(live, f))
        run_updates_stream.run_updates_stream(stream_of(spark, live, "run_updates"), f"{state}/s",
                                              f"{state}/cp").awaitTermination()
    runs = read_table(spark, sf, "pipeline_runs")
    assert rows(run_updates_stream.current_runs(runs, f"{state}/s")) == rows(
        R.merge_run_updates(runs, read_table(spark, sf, "run_updates")))


def test_ingest_stream_writes_relanded_records_once(spark, small_dir):
    big = os.path.join(os.path.dirname(small_dir), "sf0.1")
    table = pq.read_table(table_path(big, "abstract_rows"))
    folder = tempfile.mkdtemp(prefix="land-")
    files = sorted(set(table.column("source_file").to_pylist()))
    groups = [files[i::4] for i in range(4)] + [files[:1]]
    # whole files per batch; the last batch lands the first file again
    for i, names in enumerate(groups):
        mask = [s in set(names) for s in table.column("source_file").to_pylist()]
        pq.write_table(table.filter(mask), os.path.join(folder, f"land-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"land-{i:03d}.parquet"), (2_000_000 + i, 2_000_000 + i))
    out = tempfile.mkdtemp(prefix="ing-")
    ingest_stream.run_ingest_stream(stream_of(spark, folder, "abstract_rows"), out, f"{out}/cp").awaitTermination()
    got = ingest_stream.ingested_records(spark, out)
    want = accepted_records(read_table(spark, big, "abstract_rows"))
    assert want.count() > 0
    assert rows(got.select("source_file", "line_no", "original_text", "label_raw")) == rows(
        want.select("source_file", "line_no", "original_text", "label_raw"))
    assert got.select("id").distinct().count() == got.count()


@pytest.fixture(scope="module")
def odd_dir(small_dir):
    return os.path.join(os.path.dirname(small_dir), "odd")


def test_classify_stream_restart_answers_each_request_once(spark, sf):
    from corpusflow.operators.naive_bayes import fit_naive_bayes
    from corpusflow.operators.text import fit_vocabulary
    from corpusflow.sources.tables import load_stop_words
    raw, sw = read_table(spark, sf, "raw_records"), load_stop_words(spark, sf)
    model = fit_naive_bayes(raw, sw, fit_vocabulary(raw, sw))
    src = split_table(table_path(sf, "classify_requests"), 4)
    live = tempfile.mkdtemp(prefix="live-")
    out = tempfile.mkdtemp(prefix="ans-")
    files = sorted(os.listdir(src))
    for batch in (files[:2], files[2:], []):
        for f in batch:
            os.link(os.path.join(src, f), os.path.join(live, f))
        request_streams.run_classify_stream(stream_of(spark, live, "classify_requests"), model, sw, out,
                                            f"{out}/cp").awaitTermination()
    got = request_streams.answers(spark, out)
    accepted = read_table(spark, sf, "classify_requests").filter(
        F.col("input_text").isNotNull() & (F.length(F.regexp_replace("input_text", r"(?U)^\s+|\s+$", "")) > 0))
    assert got.count() == got.select("request_id").distinct().count() == accepted.count()


def test_streams_read_tables_stored_in_parts(spark, small_dir):
    """A landed file is judged over all its records though they lie in several parts."""
    source = os.path.join(os.path.dirname(small_dir), "sf0.1")
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("abstract_rows", "raw_records", "classify_requests", "run_updates", "pipeline_runs"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    key = lambda df: sorted((r.source_file, r.line_no) for r in df.select("source_file", "line_no").collect())
    streamed = key(stream_jobs.stream_ingest_abstract_files_job(spark, folder))
    assert streamed == key(stream_jobs.stream_ingest_abstract_files_job(spark, source)) and streamed
    volume = stream_jobs.stream_request_volume_windows_job(spark, folder).agg(F.sum("requests")).first()[0]
    assert volume == read_table(spark, source, "classify_requests").count()
    assert (sorted(r.run_id for r in stream_jobs.stream_merge_run_updates_job(spark, folder).collect())
            == sorted(r.run_id for r in stream_jobs.stream_merge_run_updates_job(spark, source).collect()))
