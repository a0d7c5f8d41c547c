"""Build and extend the dictionaries and the stop word list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import has_token, is_plain_word, words_of
from termloom.operators.corpus import select_article_lines, filter_visible
from termloom.operators.lexicon import Lexicon, build_entry_ids
from termloom.operators.pruning import MIN_TOTAL
from termloom.operators.words import explode_words, remove_stopwords
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import number_rows


def build_term_dictionary(
    lines: DataFrame, lexicon: Lexicon, min_total: int = MIN_TOTAL
) -> DataFrame:
    """Return ``(term_id, term, total_freq)`` for plain words seen at least ``min_total`` times.

    Only the lexicon's stop word list is used. Ids follow byte order, and rows are sorted by id.
    """
    totals = (
        explode_words(filter_visible(lines))
        .groupBy("word")
        .agg(F.count("*").alias("total_freq"))
    )
    # Make the regex depend on the total so predicate pushdown cannot run it on every occurrence.
    word_if_frequent = F.when(F.col("total_freq") >= min_total, F.col("word"))
    frequent_words = totals.withColumn("word", word_if_frequent).filter(
        is_plain_word("word")
    )
    terms = remove_stopwords(frequent_words, lexicon).withColumnRenamed("word", "term")
    return number_rows(terms, ["term"], "term_id").select(
        "term_id", "term", "total_freq"
    )


def build_term_id_mapping(
    term_dictionary: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return ``(term_id, term, new_id)`` for dictionary entries found in ``vocabulary``.

    ``vocabulary`` holds ``(term_id, term)``. Every duplicate dictionary entry maps to the new id,
    not just the last one.
    """
    entries = term_dictionary.selectExpr("line_no AS term_id", "term")
    return join_lookup(
        entries, vocabulary.selectExpr("term", "term_id AS new_id"), "term"
    )


def find_unlisted_documents(lines: DataFrame, doc_dictionary: DataFrame) -> DataFrame:
    """Return ``(line_no, doc_key)`` rows to append for documents missing from the dictionary.

    Line numbers are assigned in key order.
    """
    doc_keys = select_article_lines(lines).select("doc_key").distinct()
    missing = doc_keys.join(
        build_entry_ids(doc_dictionary, "doc_key", "doc_id"), "doc_key", "left_anti"
    )
    numbered = number_rows(missing, ["doc_key"], "place")
    max_line_no = doc_dictionary.agg(F.coalesce(F.max("line_no"), F.lit(0))).scalar()
    return numbered.select((F.col("place") + max_line_no).alias("line_no"), "doc_key")


def out_of_vocabulary_words(
    lines: DataFrame, lexicon: Lexicon, min_total: int = MIN_TOTAL
) -> DataFrame:
    """Find frequent words that are in neither the term dictionary nor the stop word list.

    Returns ``(word, total_freq, n_docs)`` for words seen at least ``min_total`` times.
    """
    oov_words = join_lookup(
        explode_words(select_article_lines(lines)),
        lexicon.listed_words,
        "word",
        "left_anti",
    )
    return (
        oov_words.groupBy("word")
        .agg(
            F.count("*").alias("total_freq"),
            F.count_distinct("doc_key").alias("n_docs"),
        )
        .filter(F.col("total_freq") >= min_total)
    )


def stopword_candidates(documents: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find words that appear in at least ``min_share`` of a language's documents.

    Returns ``(lang, word, doc_freq, doc_share)``. Documents without words are excluded, and a null
    ``lang`` is treated as a separate language.
    """
    words = documents.select(
        "lang", F.explode(F.array_distinct(words_of("text"))).alias("word")
    )
    doc_freqs = words.groupBy("lang", "word").agg(F.count("*").alias("doc_freq"))
    doc_counts = (
        documents.filter(has_token("text"))
        .groupBy("lang")
        .agg(F.count("*").alias("n_docs"))
    )
    shares = join_lookup(doc_freqs, doc_counts, "lang", match_nulls=True).selectExpr(
        "lang", "word", "doc_freq", "doc_freq / n_docs AS doc_share"
    )
    return shares.filter(F.col("doc_share") >= min_share)
