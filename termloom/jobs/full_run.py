"""Run the four stages of the main pipeline as a single resumable job."""

import logging
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import counting, pruning, ranking, weighting
from termloom.operators.lexicon import Lexicon
from termloom.plans.joins import LookupTable, join_lookup
from termloom.plans.scratch import stage
from termloom.sources import storage
from termloom.sources.claims import set_aside
from termloom.sources.layouts import COUNTS, PRUNED, TFIDF, TOTALS
from termloom.sources.saved_text import read_back, read_lines, read_saved, write_text

log = logging.getLogger(__name__)

# Stages in execution order. Each is written to a subdirectory with the same name.
STAGE_FORMATS = {
    "counts": COUNTS,
    "pruned": PRUNED,
    "top_terms": TOTALS,
    "tfidf": TFIDF,
}


def run_stages(
    lines: DataFrame,
    lexicon: Lexicon,
    output: str,
    min_total: int = pruning.MIN_TOTAL,
    k: int = ranking.TOP_TERMS,
    stop_after: str | None = None,
    sort: bool = False,
) -> list[str]:
    """Run the counting, pruning, top terms and TF-IDF stages, skipping completed ones.

    Each stage reads upstream output and is complete once its own directory is committed. To resume
    an interrupted run, call again with the same arguments: a partially written stage is moved aside
    and recomputed, and any run still writing to it fails. With ``sort``, the matrices are written
    in lexicographic key order. Returns the names of the stages that were executed.
    """
    if stop_after not in (None, *STAGE_FORMATS):
        raise ValueError(f"stop_after must be one of {', '.join(STAGE_FORMATS)}")
    spark, executed_stages = lines.sparkSession, []

    @cache
    def read_stage(name: str) -> DataFrame:
        read_args = spark, f"{output}/{name}", STAGE_FORMATS[name]
        return (
            read_back(*read_args)
            if name in executed_stages
            else stage(read_saved(*read_args))
        )

    @cache
    def get_frequent_terms() -> LookupTable:
        """Build the lookup shared by all stages after counting, as pruning drops whole terms."""
        source = (
            "pruned" if storage.is_complete(spark, f"{output}/pruned") else "counts"
        )
        return weighting.build_frequent_term_lookup(read_stage(source), min_total)

    def compute_tfidf(pruned: DataFrame) -> DataFrame:
        return weighting.with_tfidf(
            weighting.with_tf_and_idf(pruned, pruned, get_frequent_terms())
        )

    stage_builders = {
        "counts": lambda: counting.term_document_matrix(lines, lexicon),
        "pruned": lambda: join_lookup(
            read_stage("counts"), get_frequent_terms(), "term_id", "left_semi"
        ),
        "top_terms": lambda: ranking.top_k(
            get_frequent_terms().rows.drop("doc_freq"), k
        ),
        "tfidf": lambda: compute_tfidf(read_stage("pruned")),
    }
    for name, layout in STAGE_FORMATS.items():
        stage_path = f"{output}/{name}"
        if storage.is_complete(spark, stage_path):
            log.info("keeping finished stage %s", name)
        else:
            if storage.exists(spark, stage_path):
                set_aside(spark, stage_path)
            stage_df = stage_builders[name]()
            if sort and "doc_id" in layout.columns:
                stage_df = ranking.sort_by_key(stage_df, ["term_id", "doc_id"])
            write_text(stage_df, stage_path, layout)
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


def describe_stages(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(stage, n_rows, n_terms, value_sum)``: lines, distinct terms and last-field sum."""

    def field_expr(index: int) -> str:
        return f"substring_index(substring_index(line, '\t', {index}), ' ', {index})"

    def describe_stage(name: str) -> DataFrame:
        lines = read_lines(spark, f"{output}/{name}")
        return lines.agg(
            F.lit(name).alias("stage"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count(DISTINCT bigint({field_expr(1)})) AS n_terms"),
            F.expr(f"coalesce(sum(double({field_expr(-1)})), 0D) AS value_sum"),
        )

    return reduce(lambda acc, df: acc.union(df), map(describe_stage, STAGE_FORMATS))
