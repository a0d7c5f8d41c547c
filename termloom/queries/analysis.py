"""Category feature selection and term association queries."""

from pyspark.sql import DataFrame, SparkSession

from termloom.learning import centrality
from termloom.operators import categories, cooccurrence, neighbours
from termloom.queries import sql
from termloom.queries.inputs import QueryInputs


def category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms in each category."""
    data = QueryInputs(spark, data_dir)
    term_dictionary = data.table("term_dictionary")
    return categories.category_top_terms(
        data.matrix(), data.categories(), term_dictionary
    )


CATEGORY_TOP_TERMS_SQL = f"""
    WITH {sql.CELLS_CTE}
    SELECT category,
        row_number() OVER (PARTITION BY category ORDER BY sum(freq) DESC, term_id)::INT AS rank,
        term_id, term, sum(freq)::BIGINT AS total_freq,
        sum(freq) / sum(sum(freq)) OVER (PARTITION BY category) AS share
    FROM cells JOIN categories USING (doc_id) LEFT JOIN spellings USING (term_id)
    GROUP BY category, term_id, term QUALIFY rank <= 10"""


def category_mean_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by mean TF-IDF across each category's documents."""
    data = QueryInputs(spark, data_dir)
    return categories.category_mean_tfidf(data.cells(), data.categories())


CATEGORY_MEAN_TFIDF_SQL = f"""
    WITH {sql.CELLS_CTE},
    labelled AS (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY category) AS n_docs
        FROM weights JOIN categories USING (doc_id)
    ),
    means AS (
        SELECT category, term_id, sum(weight) / max(n_docs) AS mean_tfidf FROM labelled GROUP BY ALL
    )
    SELECT category, row_number() OVER ranked::INT AS rank, term_id, mean_tfidf FROM means
    WINDOW ranked AS (PARTITION BY category ORDER BY round(mean_tfidf, 9) DESC, term_id)
    QUALIFY rank <= 10"""


def category_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each category's significant terms as classifier features using a chi-square test."""
    data = QueryInputs(spark, data_dir)
    return categories.category_chi_square(data.cells(), data.categories())


CATEGORY_CHI_SQUARE_SQL = f"""
    WITH {sql.CELLS_CTE},
    labelled AS (
        SELECT category, term_id, count(DISTINCT doc_id) OVER () AS n,
            count(DISTINCT doc_id) OVER (PARTITION BY category) AS in_category,
            count(*) OVER (PARTITION BY term_id) AS with_term
        FROM cells JOIN categories USING (doc_id)
    ),
    quadrants AS (
        SELECT category, term_id, n, count(*)::DOUBLE AS a, with_term - a AS b,
            in_category - a AS c, n - a - b - c AS d
        FROM labelled GROUP BY category, term_id, n, in_category, with_term
    )
    SELECT category, term_id, a::BIGINT AS doc_freq,
        n * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM quadrants WHERE a >= 3 AND a * d > b * c AND chi_square >= 10.828"""


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations as candidates for two-word vocabulary entries."""
    data = QueryInputs(spark, data_dir)
    return neighbours.bigram_collocations(data.corpus(), data.lexicon)


BIGRAM_COLLOCATIONS_SQL = f"""
    WITH {sql.CORPUS_CTES},
    bigrams AS (
        SELECT a.term_id AS first_term_id, b.term_id AS second_term_id, count(*) AS pair_freq
        FROM (SELECT unnest(word_list) AS one, unnest(word_list[2:]) AS other FROM lines)
        JOIN vocabulary a ON a.word = one JOIN vocabulary b ON b.word = other GROUP BY ALL
    )
    SELECT *, pair_freq * sum(pair_freq) OVER () / sum(pair_freq) OVER (PARTITION BY first_term_id)
        / sum(pair_freq) OVER (PARTITION BY second_term_id) AS lift
    FROM bigrams QUALIFY pair_freq >= 3"""


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document co-occurrence counts and lift for term pairs."""
    return cooccurrence.term_cooccurrence(QueryInputs(spark, data_dir).cells())


_SHARED_DOCUMENTS = """
    shared AS (
        SELECT a.term_id AS term_id_a, b.term_id AS term_id_b, count(*) AS n_docs, a.n,
            a.doc_freq AS with_a, b.doc_freq AS with_b
        FROM sized a JOIN sized b ON a.doc_id = b.doc_id AND a.term_id < b.term_id
        GROUP BY ALL HAVING n_docs >= 3
    )"""

TERM_COOCCURRENCE_SQL = f"""
    WITH {sql.CELLS_CTE}, {_SHARED_DOCUMENTS}
    SELECT term_id_a, term_id_b, n_docs, n_docs * n / (with_a * with_b) AS lift FROM shared"""


def term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly co-occurring terms, such as multi-word names."""
    return cooccurrence.term_groups(QueryInputs(spark, data_dir).cells())


TERM_GROUPS_SQL = f"""
    WITH RECURSIVE {sql.CELLS_CTE}, {_SHARED_DOCUMENTS},
    links AS MATERIALIZED (
        SELECT unnest([term_id_a, term_id_b]) AS one, unnest([term_id_b, term_id_a]) AS other
        FROM shared WHERE 5 * n_docs >= with_a + with_b - n_docs
    ),
    reached(term_id, member) AS (
        SELECT one, one FROM links
        UNION SELECT term_id, other FROM reached JOIN links ON one = member
    )
    SELECT term_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY term_id"""


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score term importance by PageRank on the neighbour graph, as an alternative to frequency."""
    data = QueryInputs(spark, data_dir)
    lines = data.table("article_lines")
    return centrality.term_centrality(neighbours.term_neighbours(lines, data.lexicon))
