"""Test that only one job writes to an output directory, even when several target the same path."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from termloom.errors import (
    ConcurrentWriteError,
    OutputExistsError,
    UnfinishedInputError,
)
from termloom.jobs import core, exporting
from termloom.jobs.output import Output
from termloom.sources import storage
from termloom.sources.claims import OutputLock, set_aside
from termloom.sources.layouts import COUNTS
from termloom.sources.saved_text import read_lines, write_text
from tests.support import make_df, make_lexicon, read_saved_lines, write_files

# Job name -> (job function, input type, expected line count across all its output directories).
JOBS = {
    "count": (core.count_corpus, "articles", 1),
    "corpus-tfidf": (core.weigh_corpus, "articles", 1),
    "corpus-top": (core.rank_corpus, "articles", 1),
    "prune": (core.prune_matrix, "text", 2),
    "top": (core.rank_matrix, "text", 2),
    "tfidf": (core.weigh_matrix, "text", 3),
    "layouts": (exporting.export_layouts, "matrix", 3),
    "sorted": (exporting.export_sorted, "matrix", 1),
    "sink": (lambda matrix, path: write_text(matrix, path, COUNTS), "matrix", 1),
}


@pytest.fixture(scope="module")
def inputs(spark):
    lines_df = make_df(spark, [("a/1", 1, "w w w")], "article_lines")
    return {
        "articles": [lines_df, make_lexicon(spark, [], ["w"], ["a.1"])],
        "text": [make_df(spark, [("1\t1 3",)], "line string")],
        "matrix": [make_df(spark, [(1, 1, 3)])],
    }


def snapshot_folder(folder):
    return {path: path.is_file() and path.read_bytes() for path in folder.rglob("*")}


def collect_concurrent_errors(action, n_workers):
    with ThreadPoolExecutor(n_workers) as pool:
        errors = [
            future.exception()
            for future in [pool.submit(action) for _ in range(n_workers)]
        ]
    return [type(error) for error in errors if error]


@pytest.mark.parametrize("name", JOBS)
def test_existing_output_path_is_rejected_and_left_unchanged(
    spark, tmp_path, inputs, name
):
    job, input_type, _ = JOBS[name]
    write_files(tmp_path, {"file": "", "done/_FINISHED": "", "spoilt/_UNFINISHED": ""})
    (tmp_path / "empty").mkdir()
    OutputLock(spark, f"{tmp_path}/running")
    before = snapshot_folder(tmp_path)
    for existing_path in tmp_path.iterdir():
        with pytest.raises(OutputExistsError):
            job(*inputs[input_type], str(existing_path))
    assert snapshot_folder(tmp_path) == before


@pytest.mark.parametrize("name", JOBS)
def test_exactly_one_of_two_concurrent_jobs_writes(
    spark, tmp_path, monkeypatch, inputs, name
):
    job, input_type, n_lines = JOBS[name]
    barrier = Barrier(2, timeout=120)
    create_folder = storage.create_folder

    def create_folder_after_barrier(spark, path):
        if path.endswith("/out"):
            barrier.wait()
        return create_folder(spark, path)

    monkeypatch.setattr(storage, "create_folder", create_folder_after_barrier)
    assert collect_concurrent_errors(
        lambda: job(*inputs[input_type], f"{tmp_path}/out"), 2
    ) == [OutputExistsError]
    assert not storage.is_unfinished(spark, f"{tmp_path}/out")
    assert (
        sum(part.read_text().count("\n") for part in tmp_path.rglob("part-*"))
        == n_lines
    )


def test_exactly_one_thread_acquires_output_lock(spark, tmp_path):
    barrier = Barrier(6, timeout=120)

    def acquire_lock():
        barrier.wait()
        OutputLock(spark, f"{tmp_path}/{trial}/out").confirm()

    for trial in range(20):
        assert collect_concurrent_errors(acquire_lock, 6) == [OutputExistsError] * 5


def test_marker_file_enforces_lock_when_mkdir_is_not_exclusive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "create_folder", lambda *_: True)
    OutputLock(spark, f"{tmp_path}/out").finish()
    with pytest.raises(OutputExistsError):
        OutputLock(spark, f"{tmp_path}/out")


def test_stale_writer_cannot_write_to_replaced_output(spark, tmp_path, inputs):
    path = f"{tmp_path}/out"
    stale_output = Output(spark, path)
    write_text(*inputs["matrix"], stale_output.side("early"), COUNTS)
    set_aside(spark, path)
    write_text(*inputs["matrix"], path, COUNTS)
    with pytest.raises(ConcurrentWriteError):
        stale_output.write_text(*inputs["matrix"], COUNTS)
    assert read_saved_lines(path) == ["1 1\t3"] and read_lines(spark, path).count() == 1


def test_output_is_unreadable_if_lock_owner_changes_during_write(
    spark, tmp_path, inputs
):
    path = f"{tmp_path}/out"
    with OutputLock(spark, path).writing():
        set_aside(spark, path)
        write_text(*inputs["matrix"], path, COUNTS)
    assert not storage.is_complete(spark, path)
    with pytest.raises(UnfinishedInputError):
        read_lines(spark, path)
