"""Extractive summarisation: select the lines most similar to their document as a whole."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.paths import doc_key_from_path
from termloom.functions.scores import round_score
from termloom.operators.corpus import deduplicate_lines, filter_visible
from termloom.operators.lexicon import Lexicon
from termloom.operators.weighting import with_idf
from termloom.operators.words import explode_terms
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint_with_metrics, stage
from termloom.plans.sizes import compute_task_count

SUMMARY_LINES = 3

_LINE_KEY_COLUMNS = ["path", "line_no"]
_LINE_BYTES = 64
_BYTES_PER_TASK = 32 << 20

# Documents above this size are aggregated across multiple tasks. This does not affect the result.
_MAX_GATHERED_BYTES = 1 << 20


def summarise_documents(
    lines: DataFrame, lexicon: Lexicon, k: int = SUMMARY_LINES
) -> DataFrame:
    """Return each document's top ``k`` lines as ``(doc_key, rank, path, line_no, text, score)``.

    ``score`` is the cosine similarity between a line and its document, with terms weighted by count
    times IDF. Every key is treated as a document, even if unlisted. Zero-weight lines are excluded
    and duplicate line records count once. Ties are broken by path, then line number.

    Scores are aggregated from per-line term counts, so no task holds an entire large document.
    """
    texts = filter_visible(lines).select(*_LINE_KEY_COLUMNS, "text")
    line_terms = _count_line_terms(
        texts.withColumn("doc_key", doc_key_from_path("path")), lexicon
    )
    matrix = line_terms.filter("leads").selectExpr(
        "term_id", "doc_key AS doc_id", "total AS freq"
    )
    weighted = with_idf(line_terms, matrix).filter("idf > 0")
    dot_products = stage(
        weighted.groupBy("doc_key", *_LINE_KEY_COLUMNS).agg(
            F.expr("sum(freq * idf * total * idf) AS product"),
            F.expr("sqrt(sum(pow(freq * idf, 2))) AS line_norm"),
        )
    )

    # A document vector is the sum of its line vectors, so the dot products sum to its squared norm.
    norms = dot_products.groupBy("doc_key").agg(
        F.expr("sqrt(sum(product)) AS norm"), F.count("*").alias("n_lines")
    )
    scores = join_lookup(
        dot_products, checkpoint_lookup_table(norms, "n_lines"), "doc_key"
    ).selectExpr("doc_key", *_LINE_KEY_COLUMNS, "product / line_norm / norm AS score")
    top_lines = top_per_group(
        scores, "doc_key", [round_score("score").desc(), *_LINE_KEY_COLUMNS], k
    )
    summaries = deduplicate_lines(join_lookup(texts, top_lines, _LINE_KEY_COLUMNS))
    return summaries.select("doc_key", "rank", *_LINE_KEY_COLUMNS, "text", "score")


def _count_line_terms(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(doc_key, path, line_no, term_id, freq, total, leads)`` per line and term.

    ``total`` is the term's count in the whole document, and ``leads`` flags one row per document
    and term. There are far fewer lines than line-term rows, so normal-sized documents are
    partitioned by ``doc_key`` before tokenisation, which avoids shuffling their term counts.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _LINE_BYTES).alias(
        "size"
    )
    doc_sizes, metrics = checkpoint_with_metrics(
        texts.groupBy("doc_key").agg(size), size=F.sum("size")
    )
    large_docs = checkpoint_lookup_table(
        doc_sizes.filter(F.col("size") > _MAX_GATHERED_BYTES).select("doc_key")
    )
    n_tasks = compute_task_count(texts.sparkSession, metrics["size"], _BYTES_PER_TASK)

    def count_terms(how: str, *partition_cols: str) -> DataFrame:
        partitioned = join_lookup(texts, large_docs, "doc_key", how).repartition(
            n_tasks, *partition_cols
        )
        occurrences = explode_terms(
            partitioned.dropDuplicates(["doc_key", *_LINE_KEY_COLUMNS]), lexicon
        )
        return occurrences.groupBy("doc_key", *_LINE_KEY_COLUMNS, "term_id").agg(
            F.count("*").alias("freq")
        )

    term_window = Window.partitionBy("doc_key", "term_id").orderBy("term_id")
    counts = count_terms("left_anti", "doc_key").withColumns(
        {
            "total": F.sum("freq").over(term_window),
            "leads": F.row_number().over(term_window) == 1,
        }
    )
    if not large_docs.rows.isEmpty():
        large_doc_counts = stage(count_terms("left_semi", *_LINE_KEY_COLUMNS))
        line_key = F.struct(*_LINE_KEY_COLUMNS)
        totals = large_doc_counts.groupBy("doc_key", "term_id").agg(
            F.sum("freq").alias("total"),
            F.min(line_key).alias("first"),
            F.count("*").alias("n"),
        )
        large_doc_counts = join_lookup(
            large_doc_counts,
            checkpoint_lookup_table(totals, "n"),
            ["doc_key", "term_id"],
        )
        counts = counts.union(
            large_doc_counts.withColumn("leads", line_key == F.col("first"))[
                counts.columns
            ]
        )
    return stage(counts)
