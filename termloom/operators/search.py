"""An inverted index over the cells, and ranked retrieval for saved searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import round_score
from termloom.operators.lexicon import Lexicon
from termloom.operators.pruning import filter_by_terms
from termloom.operators.statistics import document_frequency
from termloom.operators.weighting import with_weight
from termloom.operators.words import explode_terms
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import number_rows, top_per_group
from termloom.plans.scratch import checkpoint

POSTINGS_PER_BLOCK = 128
HITS_PER_SEARCH = 10


def inverted_index(cells: DataFrame, block_size: int = POSTINGS_PER_BLOCK) -> DataFrame:
    """Build posting lists as ordered blocks of ``(term_id, block_no, doc_ids, freqs, doc_freq)``.

    Postings are numbered globally using range partitioning, which splits a common term's list
    across partitions, so no task has to sort or hold a whole list.
    """
    postings = number_rows(cells, ["term_id", "doc_id"], "place")
    term_stats = postings.groupBy("term_id").agg(
        F.min("place").alias("first_place"), F.count("*").alias("doc_freq")
    )
    block_no = F.expr(f"(place - first_place) DIV {block_size} + 1").alias("block_no")
    blocks = join_lookup(postings, term_stats, "term_id").groupBy(
        "term_id", block_no, "doc_freq"
    )
    blocks = blocks.agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "freq"))).alias("block")
    )
    return blocks.selectExpr(
        "term_id",
        "block_no",
        "block.doc_id AS doc_ids",
        "block.freq AS freqs",
        "doc_freq",
    )


def search_terms(searches: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(search_id, term_id)`` for the distinct terms in each search's ``text``."""
    return checkpoint(
        explode_terms(searches, lexicon).select("search_id", "term_id").distinct()
    )


def tfidf_search(
    cells: DataFrame, query_terms: DataFrame, k: int = HITS_PER_SEARCH
) -> DataFrame:
    """Return each search's top ``k`` documents by summed TF-IDF.

    ``query_terms`` is the output of :func:`search_terms`.
    """
    return _rank_documents(
        with_weight(filter_by_terms(cells, query_terms), cells), query_terms, k
    )


def bm25_search(
    cells: DataFrame,
    query_terms: DataFrame,
    k: int = HITS_PER_SEARCH,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return each search's top ``k`` documents by BM25.

    ``query_terms`` is the output of :func:`search_terms`.
    """
    lengths = checkpoint_lookup_table(
        cells.groupBy("doc_id").agg(F.sum("freq").alias("length"))
    )
    n_docs = lengths.rows.agg(F.count("length")).scalar()
    mean_length = lengths.rows.agg(F.avg("length")).scalar()

    postings = filter_by_terms(cells, query_terms)
    postings = join_lookup(
        join_lookup(postings, lengths, "doc_id"),
        document_frequency(postings),
        "term_id",
    )
    freq, doc_freq = F.col("freq"), F.col("doc_freq")
    idf = F.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / mean_length)
    weighted = postings.withColumn(
        "weight", idf * (k1 + 1) * freq / (freq + length_norm)
    )
    return _rank_documents(weighted, query_terms, k)


def _rank_documents(weighted: DataFrame, query_terms: DataFrame, k: int) -> DataFrame:
    matches = join_lookup(
        weighted.select("term_id", "doc_id", "weight"), query_terms, "term_id"
    )
    scores = matches.groupBy("search_id", "doc_id").agg(F.sum("weight").alias("score"))
    top_hits = top_per_group(
        scores, "search_id", [round_score("score").desc(), "doc_id"], k
    )
    return top_hits.select("search_id", "rank", "doc_id", "score")
