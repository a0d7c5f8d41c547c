"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of tables described in
:mod:`termloom.llm.tables`. Every stage except the last preserves its input columns, and empty
input produces an empty result.

Line deduplication removes text that later stages match on: it reduces a near-duplicate to the lines
that differ, and may reduce a leaked benchmark question to its answer. The next two stages therefore
check both the current text of each row and its original text in the ``documents`` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import tables
from termloom.llm.decontamination import drop_contaminated
from termloom.llm.language import fit_language_model, drop_unidentified
from termloom.llm.line_dedup import deduplicate_document_lines
from termloom.llm.packing import pack_documents
from termloom.llm.simhash import deduplicate_by_original_groups, without_near_duplicates
from termloom.llm.tokenizing import default_tokenizer_path
from termloom.plans.scratch import stage_sequentially


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, have no letters, or are not clearly in one language.

    The language model is trained on the rows of ``docs`` that have a ``lang`` label. Documents are
    classified by text alone, so none is dropped for lacking a label, even if all labels are missing.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that become empty as a result.

    ``n_chars`` is recomputed, and is null for null text.
    """
    return deduplicate_document_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near-duplicates."""
    originals = tables.read(spark, sf_dir, "documents")
    docs = deduplicate_by_original_groups(docs, originals, shingle_words=3, radius=3)
    return without_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a ``benchmark`` item in current or original text. Nulls never match."""
    originals, benchmark = (
        tables.read(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return drop_contaminated(docs, benchmark, originals=originals)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows as segments of sequences of up to 4096 token ids. Null text counts as empty."""
    return pack_documents(docs, default_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output."""
    *upstream_stages, final_stage = (
        partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES
    )
    return final_stage(
        stage_sequentially(tables.read(spark, sf_dir, "documents"), upstream_stages)
    )
