"""Build sparse term-document count matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import with_optimizer_barrier
from termloom.functions.stemming import stem_column
from termloom.functions.text import (
    DEFAULT_STRIP_PATTERN,
    PUNCTUATION_PATTERN,
    is_plain_word,
    tokens_of,
    normalize_token,
    words_of,
)
from termloom.operators.corpus import select_article_lines, filter_visible
from termloom.operators.lexicon import Lexicon, build_entry_ids
from termloom.operators.words import (
    encode_corpus,
    encode_documents,
    explode_terms,
    explode_words,
    remove_stopwords,
)
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import checkpoint, stage_unless_small

HASH_BUCKETS = 262_144

# The most common function words in English, French, German and Spanish.
MULTILINGUAL_STOP_WORDS = tuple(
    "the of and to in is a that it for de la en le les der die und el los".split()
)


def count_terms(occurrences: DataFrame) -> DataFrame:
    """Aggregate individual term occurrences into ``(term_id, doc_id, freq)``."""
    return occurrences.groupBy("term_id", "doc_id").agg(F.count("*").alias("freq"))


def term_document_matrix(
    lines: DataFrame, lexicon: Lexicon, strip_pattern: str = DEFAULT_STRIP_PATTERN
) -> DataFrame:
    """Count term occurrences per document. Documents not in the dictionary share a null id."""
    return count_terms(encode_corpus(lines, lexicon, strip_pattern))


def corpus_term_totals(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute ``(term_id, term, total_freq)`` from the text without building the matrix."""
    occurrences = explode_terms(filter_visible(lines), lexicon).withColumnRenamed(
        "word", "term"
    )
    return occurrences.groupBy("term_id", "term").agg(F.count("*").alias("total_freq"))


def stemmed_term_document_matrix(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build the count matrix after stripping punctuation and applying Porter stemming.

    Only distinct words are stemmed. Those whose stem is in the term dictionary form a lookup table
    of inflected forms, which is then joined to the corpus so that counting stays in the JVM.
    """
    distinct_words = (
        explode_words(filter_visible(lines), PUNCTUATION_PATTERN)
        .select("word")
        .distinct()
    )
    stems = checkpoint(
        remove_stopwords(distinct_words, lexicon).withColumn(
            "term", stem_column("word")
        )
    )
    inflected_forms = join_lookup(
        stems, build_entry_ids(lexicon.term_dictionary, "term", "term_id"), "term"
    )
    words = explode_words(
        encode_documents(select_article_lines(lines), lexicon), PUNCTUATION_PATTERN
    )
    return count_terms(join_lookup(words, inflected_forms.drop("term"), "word"))


def hashed_term_document_matrix(
    documents: DataFrame, n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Compute ``(doc_id, bucket, freq)`` by feature hashing each word's UTF-8 bytes with CRC-32."""

    def hash_to_bucket(token: Column) -> Column:
        return (F.crc32(normalize_token(token).cast("binary")) % n_buckets).cast("int")

    return _count_within_rows(
        documents, F.transform(tokens_of("text"), hash_to_bucket), "bucket"
    )


def open_vocabulary_matrix(
    documents: DataFrame, stop_words: Sequence[str] = MULTILINGUAL_STOP_WORDS
) -> DataFrame:
    """Build the count matrix from ``(doc_id, text)`` rows without dictionaries.

    Every plain word that is not a stop word is a term, and serves as its own ``term_id``.
    """
    counts = _count_within_rows(documents, words_of("text"), "term_id")
    return counts.filter(
        ~F.col("term_id").isin(list(stop_words)) & is_plain_word("term_id")
    )


def _count_within_rows(
    documents: DataFrame, items: Column, output_col: str
) -> DataFrame:
    """Count the elements of ``items`` as ``(doc_id, <output_col>, freq)`` without a shuffle.

    Each row is a whole document, so run-length encoding its sorted array gives the counts.
    """
    run_ends = (
        "filter(sequence(1, size(items)), i -> NOT items[i - 1] <=> get(items, i))"
    )
    run_struct = "struct(items[stop - 1], bigint(stop - coalesce(get(ends, n - 1), 0)))"
    return (
        documents.select(
            "doc_id", with_optimizer_barrier(F.sort_array(items)).alias("items")
        )
        .filter("size(items) > 0")
        .withColumn("ends", F.expr(run_ends))
        .selectExpr(
            "doc_id",
            f"inline(transform(ends, (stop, n) -> {run_struct})) AS ({output_col}, freq)",
        )
    )


def sum_cells(matrix: DataFrame) -> DataFrame:
    """Sum ``freq`` per term and document, including rows with a null ``doc_id``."""
    return matrix.groupBy("term_id", "doc_id").agg(F.sum("freq").alias("freq"))


def prepare_listed_cells(matrix: DataFrame) -> DataFrame:
    """Sum cells with non-null ids and prepare them for reuse by multiple branches of a plan."""
    valid_rows = matrix.filter("doc_id IS NOT NULL AND term_id IS NOT NULL")
    # Filtering on the sum prevents any branch from pruning it, so all can reuse a single shuffle.
    return stage_unless_small(sum_cells(valid_rows).filter("freq IS NOT NULL"))
