"""Convert lines of text to term occurrences: tokenise, normalise, filter and encode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import (
    DEFAULT_STRIP_PATTERN,
    tokens_of,
    normalize_token,
    words_of,
)
from termloom.operators.corpus import select_article_lines
from termloom.operators.lexicon import Lexicon
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import stage

# Stop lists up to this size are inlined in the query plan as a set.
MAX_INLINE_STOP_WORDS = 10_000


def tokenize(lines: DataFrame, column: str = "text") -> DataFrame:
    """Explode ``column`` into one row per ``token``, with its 1-based ``pos`` in the line."""
    other_cols = [name for name in lines.columns if name != column]
    tokens = lines.select(
        *other_cols, F.posexplode(tokens_of(column)).alias("pos", "token")
    )
    return tokens.withColumn("pos", F.expr("pos + 1"))


def normalize(
    tokens: DataFrame, strip_pattern: str = DEFAULT_STRIP_PATTERN
) -> DataFrame:
    """Add ``word`` by removing ``strip_pattern`` matches from each token, then lower-casing it."""
    return tokens.withColumn("word", normalize_token(F.col("token"), strip_pattern))


def explode_words(
    lines: DataFrame, strip_pattern: str = DEFAULT_STRIP_PATTERN
) -> DataFrame:
    """Explode ``text`` into one row per normalised ``word``, with its ``pos`` in the line."""
    words = normalize(tokenize(lines), strip_pattern).drop("token")
    # Words are never null. Marking them non-nullable avoids join null checks that normalise twice.
    return words.withColumn("word", F.expr("coalesce(word, '')"))


def remove_stopwords(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Drop rows whose ``word`` is in the stop list."""
    return join_lookup(words, lexicon.stop_list, "word", "left_anti")


def encode_terms(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``term_id``, dropping the rows whose ``word`` is a stop word or not in the dictionary."""
    return join_lookup(words, lexicon.vocabulary, "word")


def encode_documents(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``doc_id`` by looking up ``doc_key``. Unlisted documents are kept with a null id."""
    return join_lookup(rows, lexicon.documents, "doc_key", "left")


def explode_terms(
    lines: DataFrame, lexicon: Lexicon, strip_pattern: str = DEFAULT_STRIP_PATTERN
) -> DataFrame:
    """Explode ``text`` into one row per term occurrence, with ``pos``, ``word`` and ``term_id``."""
    return encode_terms(explode_words(lines, strip_pattern), lexicon)


def encode_corpus(
    lines: DataFrame, lexicon: Lexicon, strip_pattern: str = DEFAULT_STRIP_PATTERN
) -> DataFrame:
    """Apply :func:`explode_terms` to the visible files and add ``doc_id``.

    The document lookup precedes tokenisation, so it runs once per line instead of once per word.
    """
    return explode_terms(
        encode_documents(select_article_lines(lines), lexicon), lexicon, strip_pattern
    )


def strip_stopwords(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace each row's ``text`` with its non-stop ``words``, in order, and ``n_removed``."""
    stop_words = (
        lexicon.stop_words.select("term").limit(MAX_INLINE_STOP_WORDS + 1).collect()
    )
    other_cols = [name for name in lines.columns if name != "text"]
    tokenized = lines.select(
        *other_cols, F.coalesce(words_of("text"), F.array()).alias("_all")
    )
    if len(stop_words) > MAX_INLINE_STOP_WORDS:
        return _strip_by_join(tokenized, other_cols, lexicon)

    inline_stop_words = sorted({row.term for row in stop_words if row.term is not None})
    filtered = tokenized.withColumn(
        "words", F.filter("_all", lambda word: ~word.isin(inline_stop_words))
    )
    return filtered.selectExpr(
        *other_cols, "words", "size(_all) - size(words) AS n_removed"
    )


def _strip_by_join(
    tokenized: DataFrame, other_cols: list[str], lexicon: Lexicon
) -> DataFrame:
    """Anti-join the words against a large stop list, then reassemble each line."""
    # Row ids keep duplicate rows distinct. Stage them so that a task retry cannot change the ids.
    staged = stage(tokenized.withColumn("_row", F.monotonically_increasing_id()))
    words = staged.select("_row", F.posexplode("_all").alias("pos", "word"))
    ordered_words = F.sort_array(F.collect_list(F.struct("pos", "word")))["word"]
    filtered = (
        remove_stopwords(words, lexicon)
        .groupBy("_row")
        .agg(ordered_words.alias("words"))
    )
    joined = staged.join(filtered, "_row", "left").withColumn(
        "words", F.coalesce("words", F.array())
    )
    return joined.selectExpr(
        *other_cols, "words", "size(_all) - size(words) AS n_removed"
    )
