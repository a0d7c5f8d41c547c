"""Test each streaming job with one file per micro-batch and a simulated mid-batch failure."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termloom.cli.main import main
from termloom.queries import sql, streams
from termloom.queries.inputs import QueryInputs
from termloom.sources import stored_tables
from termloom.sources.tables import stream_table
from termloom.streaming import articles, files, matrices
from tests.support import (
    make_arrow_table,
    assert_same_table,
    to_multiset,
    make_df,
    make_lexicon,
    run_sql,
    settings,
    fetch_sql_rows,
    capture_stage_metrics,
    write_files,
)

# Job class -> (input table, stored table whose commit triggers the failure, reference SQL).
JOBS = {
    articles.MatrixStream: (
        "article_lines",
        "matrix",
        streams.STREAM_TERM_DOCUMENT_MATRIX_SQL,
    ),
    articles.DocumentFrequencyStream: (
        "article_lines",
        "frequencies",
        streams.STREAM_DOCUMENT_FREQUENCY_SQL,
    ),
    articles.WindowedCountsStream: (
        "article_lines",
        "set_aside",
        streams.STREAM_WINDOWED_TERM_COUNTS_SQL,
    ),
    articles.SearchAlertStream: (
        "article_lines",
        "alerts",
        streams.STREAM_SEARCH_ALERTS_SQL,
    ),
    matrices.PruningStream: (
        "matrix_cells",
        "terms",
        streams.STREAM_PRUNE_RARE_TERMS_SQL,
    ),
    matrices.TopTermsStream: ("count_lines", "totals", streams.STREAM_TOP_TERMS_SQL),
    files.ChangedTotalsStream: (
        "file_changes",
        "totals",
        streams.STREAM_CHANGED_TERM_TOTALS_SQL,
    ),
}


def make_job(kind, data, folder):
    if kind.__module__ == matrices.__name__:
        return kind(data.spark, folder)
    searches = (
        [data.table("saved_searches")] if kind is articles.SearchAlertStream else []
    )
    return kind(data.spark, folder, data.lexicon, *searches)


def fail_after_second_commit(table):
    original_commit = table._commit

    def commit_then_fail(df, label, *args):
        original_commit(df, label, *args)
        if label == "batch-1":
            raise RuntimeError("stopped by the test")

    table._commit = commit_then_fail


def stop_and_resume(kind, data, folder):
    input_table, failing_table, _ = JOBS[kind]
    stream = stream_table(
        data.spark, data.path(input_table), input_table, files_per_batch=1
    )
    failing_job = make_job(kind, data, folder)
    fail_after_second_commit(getattr(failing_job, failing_table))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(stream)
    resumed_job = make_job(kind, data, folder)
    resumed_job.catch_up(stream)
    return resumed_job


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(JOBS)) as pool:
        patch.setattr(stored_tables, "FOLDERS_PER_MERGE", 2)
        patch.setattr(stored_tables, "ROWS_PER_BUCKET", 20)
        folders = {kind: str(tmp_path_factory.mktemp(kind.__name__)) for kind in JOBS}
        return {
            kind: pool.submit(
                stop_and_resume, kind, QueryInputs(spark, awkward_dir), folder
            )
            for kind, folder in folders.items()
        }


@pytest.mark.parametrize("kind", JOBS)
def test_restart_causes_no_data_loss_or_duplicates(kind, resumed, awkward_dir):
    result = resumed[kind].result().current()
    assert_same_table(result.toArrow(), run_sql(awkward_dir, JOBS[kind][2]))


def test_late_and_null_timestamp_lines_are_quarantined_once(resumed, awkward_dir):
    late_lines_sql = f"""
        WITH {sql.CORPUS_CTES} SELECT path, line_no FROM lines
        WHERE written_at IS NULL OR loaded_at > written_at + INTERVAL 24 HOURS"""
    quarantined = resumed[articles.WindowedCountsStream].result().set_aside.read()
    assert to_multiset(quarantined.select("path", "line_no")) == to_multiset(
        fetch_sql_rows(awkward_dir, late_lines_sql)
    )


def test_top_terms_stream_records_rejected_lines_and_publishes_every_batch(
    resumed, awkward_dir
):
    rejected_lines_sql = f"""
        WITH {sql.SAVED_LINES_CTE}
        SELECT line, reason FROM judged WHERE table_name = 'count_lines' AND reason IS NOT NULL"""
    job = resumed[matrices.TopTermsStream].result()
    assert to_multiset(job.rejected.read()) == to_multiset(
        fetch_sql_rows(awkward_dir, rejected_lines_sql)
    )
    assert [job.top.log.at(version).folders[0].n_rows for version in range(3)] == [
        10,
        10,
        10,
    ]


def feed_stream_batches(spark, folder, table_name, batches):
    """Write each batch to ``folder`` as Parquet, yielding a stream over it after each write."""
    Path(folder).mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, table_name), f"{folder}/{batch_id}.parquet"
        )
        if batch_id:
            # Backdate later files by years to simulate files moved in from an archive.
            os.utime(f"{folder}/{batch_id}.parquet", (10**9, 10**9))
        yield stream_table(spark, folder, table_name)


def test_redelivered_line_is_deduplicated_after_restart(spark, tmp_path):
    first = ("a/1.txt", 1, "x")
    second = ("a/1.txt", 2, None)
    batches = [[first, first], [second, first, ("_a/2.txt", 1, "y")]]
    for stream in feed_stream_batches(
        spark, f"{tmp_path}/in", "article_lines", batches
    ):
        job = articles.CorpusIngest(spark, f"{tmp_path}/job")
        (query := job.start(stream)).awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )
    assert to_multiset(job.current().select("path", "line_no", "text")) == to_multiset(
        [first, second]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batches_with_identical_timestamps_are_distinguished(spark, tmp_path):
    def create_job():
        lexicon = make_lexicon(spark, terms=["x", "y"])
        return articles.DocumentFrequencyStream(spark, f"{tmp_path}/job", lexicon)

    def fail_batch(batch, label):
        raise RuntimeError("stopped by the test")

    batches = [[("a/1.txt", 1, "x")], [("a/1.txt", 2, "x y")]]
    feed = feed_stream_batches(spark, f"{tmp_path}/in", "article_lines", batches)
    create_job().catch_up(next(feed))
    stream, failing_job = next(feed), create_job()
    failing_job._apply = fail_batch
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(stream)

    # Edit the offset log so the second batch is replayed with the first batch's timestamp.
    first_path, second_path = (
        f"{tmp_path}/job/checkpoint/offsets/{batch_id}" for batch_id in range(2)
    )
    timestamp_re = re.compile(r'"batchTimestampMs":\d+')
    patched_log = timestamp_re.sub(
        timestamp_re.search(Path(first_path).read_text())[0],
        Path(second_path).read_text(),
    )
    Path(second_path).write_text(patched_log)
    Path(second_path).with_name(".1.crc").unlink()
    assert to_multiset(create_job().catch_up(stream)) == to_multiset(
        [(1, 1, 0.0), (2, 1, 0.0)]
    )


def test_cells_are_buffered_until_term_reaches_threshold(spark, tmp_path):
    batches = [
        [(1, None, 1), (2, 1, 3)],
        [(1, None, 1), (2, 2, 1)],
        [(1, 3, 1), (9, 9, 2)],
    ]
    expected = [[(2, 1, 3)], [(2, 2, 1)], [(1, None, 1), (1, None, 1), (1, 3, 1)]]
    emitted = to_multiset([])
    for stream, new_rows in zip(
        feed_stream_batches(spark, f"{tmp_path}/in", "matrix_cells", batches), expected
    ):
        emitted += to_multiset(new_rows)
        assert (
            to_multiset(
                matrices.PruningStream(spark, f"{tmp_path}/job").catch_up(stream)
            )
            == emitted
        )


def test_alert_is_emitted_once_when_all_search_terms_match(spark, tmp_path):
    lexicon = make_lexicon(spark, terms=["x", "y"])
    searches = make_df(spark, [(7, "x Y"), (8, "unknown")], "saved_searches")
    batches = [[("a/1.txt", 1, "x")], [("b/a/1.more", 1, "y")], [("a/1.txt", 2, "x y")]]
    expected = [[], [(7, "a.1")], [(7, "a.1")]]
    feed = feed_stream_batches(spark, f"{tmp_path}/in", "article_lines", batches)
    for stream, alerts in zip(feed, expected):
        job = articles.SearchAlertStream(spark, f"{tmp_path}/job", lexicon, searches)
        assert to_multiset(job.catch_up(stream)) == to_multiset(alerts)


def test_top_terms_update_as_text_files_arrive(spark, tmp_path):
    for name, line, expected_top in (
        ("a", "1 1\t2\n", (1, 1, 2)),
        ("b", "2\t1 3\n", (1, 2, 3)),
    ):
        folder = write_files(tmp_path / "in", {name: line})
        assert main(["stream-top", folder, f"{tmp_path}/job", "--text"]) == 0
        assert (
            min(
                to_multiset(matrices.TopTermsStream(spark, f"{tmp_path}/job").current())
            )
            == expected_top
        )


def test_task_count_scales_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("termloom.streaming.base._SHUFFLED_BYTES_PER_TASK", 8000)
    terms = [f"t{n}" for n in range(50)]
    doc_keys = [f"a.{n}" for n in range(2000)]
    lines = make_arrow_table(
        [(f"a/{n}", 1, " ".join(terms)) for n in range(2000)], "article_lines"
    )
    pq.write_table(lines, tmp_path / "lines.parquet")
    stream = stream_table(spark, f"{tmp_path}/lines.parquet", "article_lines")
    job = articles.MatrixStream(
        spark, f"{tmp_path}/job", make_lexicon(spark, [], terms, doc_keys)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}):
        stages = capture_stage_metrics(spark, lambda: job.catch_up(stream))
    [write_stage] = [stage for stage in stages if stage.outputRecords() == 100_000]
    assert write_stage.numTasks() > 30
    assert to_multiset(job.current().groupBy("freq").count()) == to_multiset(
        [(1, 100_000)]
    )
