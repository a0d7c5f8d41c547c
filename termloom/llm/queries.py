"""Queries that run each operator with typical parameters on :mod:`termloom.llm.tables`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import tables
from termloom.llm.chat import render_speaker_views
from termloom.llm.circulant import MinHashConfig
from termloom.llm.decontamination import find_contamination
from termloom.llm.extraction import extract_articles
from termloom.llm.kmeans import cluster_vectors, with_cluster_figures
from termloom.llm.language import fit_language_model, identify_languages
from termloom.llm.line_dedup import remove_repeated_lines
from termloom.llm.minhash import find_minhash_clusters
from termloom.llm.packing import pack_documents, checksum_pieces
from termloom.llm.simhash import find_near_duplicate_groups
from termloom.llm.token_counts import length_histogram, length_profile
from termloom.llm.tokenizing import default_tokenizer_path
from termloom.llm.toxicity import fit_toxicity, score_toxicity
from termloom.llm.vector_search import build_index, find_nearest_neighbours
from termloom.plans.joins import join_lookup, checkpoint_lookup_table


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as text maps to ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding the ``held_out`` fifth from training.

    A document with conflicting labels counts as toxic.
    """
    docs = tables.read(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = tables.read(spark, data_dir, "labels").filter(~held_out)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    examples = join_lookup(
        docs.select("doc_id", "text"), checkpoint_lookup_table(labels), "doc_id"
    )
    return score_toxicity(docs, fit_toxicity(examples)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_toxic_sentences",
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and truncated total for each observed token length."""
    docs = tables.read(spark, data_dir, "documents")
    return length_profile(length_histogram(docs, default_tokenizer_path()))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with training spans."""
    return render_speaker_views(tables.read(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values."""
    docs, benchmark = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's position."""
    docs = tables.read(spark, data_dir, "documents")
    return checksum_pieces(pack_documents(docs, default_tokenizer_path()))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 by inner product for each vector whose id is divisible by 20."""
    vectors = tables.read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, with its length in code points."""
    articles = extract_articles(tables.read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(tables.read(spark, data_dir, "documents")).drop(
        "removed"
    )


DEDUPLICATED_LINES_SQL = """
    WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
    filled AS (
        SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM lines WHERE content <> ''
    ),
    windows AS (
        SELECT doc_id, place AS opens, lead(place, 2) OVER onward AS closes,
            [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
        FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    ),
    covered AS (
        SELECT DISTINCT doc_id, unnest(range(opens, closes + 1)) AS place, true AS goes
        FROM (
            FROM windows WHERE closes NOT NULL
            QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, opens) > 1
        )
    )
    SELECT doc_id,
        if(count(line) > 0,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), ''),
           NULL) AS text,
        count(line)::INT AS n_lines, count(goes)::INT AS n_removed
    FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near-duplicates."""
    groups = find_near_duplicate_groups(tables.read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of their five-word shingles."""
    docs = tables.read(spark, data_dir, "documents")
    return find_minhash_clusters(docs, MinHashConfig(shingle_words=5, percent=85))


MINHASH_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[place:place + 4], ' ')
            FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0
    ),
    sizes AS (
        SELECT doc_id, count(DISTINCT shingle) AS n
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    shares AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT one, other
        FROM shares JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n + b.n - shared)
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
    )
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n"""


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional vector to one of 8 clusters and report per-cluster inertia."""
    vectors = tables.read(spark, data_dir, "embeddings")
    return with_cluster_figures(
        cluster_vectors(vectors, dimension=64, k=8, iterations=10, seed=3)
    )
