import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termloom.llm import batches, language, queries
from termloom.plans.scratch import stage
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_sample_table,
)
from tests.support import make_arrow_table, to_multiset

QUESTION = generate_text(0, 20)


@pytest.fixture
def folder(tmp_path):
    benchmark_table = make_arrow_table([(1, QUESTION)], "item_id long, text string")
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    pq.write_table(
        make_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, folder):
    passage = "\n".join(generate_text(n, 8) for n in (1, 2, 3))
    long_text = generate_text(4, 9000)
    clean_rows = [(n, generate_text(n, 60), "aa") for n in range(10, 20)]
    clean_rows += [(n, generate_text(n, 60, "αβγδεζ"), "bb") for n in range(20, 30)]
    clean_rows += [(1, passage, "aa"), (2, f"{passage}\nthe rest", None)]
    clean_rows += [(3, long_text), (None, generate_text(5, 40))]
    unidentified_rows = [(40, None, "aa"), (41, "", "aa"), (42, "12 34")]
    duplicate_rows = [(44, f"{long_text} more"), (3, long_text)]
    dropped_by_stage = [
        unidentified_rows,
        [(43, passage)],
        duplicate_rows,
        [(45, f"so {QUESTION}")],
    ]

    docs_df = input_df = documents(spark, clean_rows + sum(dropped_by_stage, []))
    for stage_number, (_, run_stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = stage(run_stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            row[:1] for row in sum(dropped_by_stage[stage_number:], clean_rows)
        )
    assert to_multiset(
        docs_df.filter("doc_id = 2").select("text", "n_chars")
    ) == to_multiset([("the rest", 8)])
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert to_multiset(chunks_df.filter("start = 0").select("doc_id")) == to_multiset(
        row[:1] for row in clean_rows
    )


def test_drops_contaminated_and_near_duplicate_unlabelled_docs_after_line_dedup(
    spark, folder
):
    words = QUESTION.split()
    lines = [generate_text(n, 200) for n in range(10, 40)]
    question = "\n".join(" ".join(words[i : i + 5]) for i in range(0, 20, 5))
    texts = [f"{generate_text(1, 30)}\n{question}", f"{question}\nthe answer is blue"]
    texts += [
        "\n".join(lines),
        "\n".join([*lines, "one more"]),
        "\n".join([*lines[:3], "mine"]),
    ]
    pq.write_table(
        make_arrow_table(enumerate(texts), DOCUMENTS_SCHEMA),
        f"{folder}/documents.parquet",
    )
    assert {chunk.doc_id for chunk in corpus_pipeline.run(spark, folder).collect()} == {
        2,
        4,
    }

    unrelated_df = documents(spark, [(n, generate_text(n + 50, 40)) for n in range(5)])
    for _, run_stage in corpus_pipeline.STAGES[2:4]:
        assert run_stage(spark, unrelated_df, folder).count() == 5


@pytest.mark.parametrize("name", ["language_id", "simhash_near_dedup"])
def test_python_worker_batch_size_is_bounded(spark, folder, monkeypatch, name):
    original_text_slices = batches.text_slices

    def slice_with_size_check(texts):
        if len(texts) > 1024:
            raise MemoryError(f"{len(texts)} texts in one batch")
        return original_text_slices(texts)

    for module in (batches, language):
        monkeypatch.setattr(module, "text_slices", slice_with_size_check)
    docs_df = documents(
        spark, [(n, generate_text(n, 12), "aa") for n in range(3000)]
    ).coalesce(1)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder).count() == 3000


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_most_sample_documents_are_packed(spark, sample_dir):
    docs = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    chunks = corpus_pipeline.run(spark, sample_dir).collect()
    packed_ids = [chunk.doc_id for chunk in chunks if not chunk.start]
    assert (
        0.75 * len(docs)
        < len(packed_ids)
        == len({docs[doc_id] for doc_id in packed_ids})
        < len(docs)
    )
    duplicates_df = queries.simhash_groups(spark, sample_dir).filter(
        "doc_id != component_id"
    )
    contaminated_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert not {
        row.doc_id for df in (duplicates_df, contaminated_df) for row in df.collect()
    } & set(packed_ids)
