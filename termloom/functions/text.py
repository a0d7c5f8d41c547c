"""Text tokenization and token normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters. Vertical tabs and non-ASCII spaces are not included.
TOKEN_SEPARATORS = " \t\n\r\f"

# Pattern stripped from tokens by default. The slashes and "ig" match literally, so ordinary
# punctuation is kept. Existing matrices were built this way, and new ones must stay compatible.
DEFAULT_STRIP_PATTERN = "/[^A-Z0-9£]/ig"

# Strips everything except ASCII letters, digits and the pound sign.
PUNCTUATION_PATTERN = "[^A-Za-z0-9£]"


def split_on(text: Column | str, separators: str) -> Column:
    """Split ``text`` on spaces and the other ``separators``, dropping empty strings.

    Mapping every separator to a space first lets the JVM split without a regex engine.
    """
    space = F.lit(" ")
    for separator in separators.replace(" ", ""):
        text = F.replace(text, F.lit(separator), space)
    return F.array_remove(F.split(text, " "), "")


def tokens_of(text: Column | str) -> Column:
    """Return the tokens of ``text`` in order, or null for null text."""
    return split_on(text, TOKEN_SEPARATORS)


def has_token(text: str) -> Column:
    """Check whether ``text`` contains a token, without splitting it."""
    return F.col(text).rlike(f"[^{TOKEN_SEPARATORS}]")


def normalize_token(
    token: Column, strip_pattern: str = DEFAULT_STRIP_PATTERN
) -> Column:
    """Remove every match of ``strip_pattern`` from ``token``, then lowercase it."""
    stripped = F.regexp_replace(token, strip_pattern, "")
    if strip_pattern == DEFAULT_STRIP_PATTERN:
        # Very few tokens can match, and a substring check is far cheaper than the regex.
        stripped = F.when(token.contains("/ig"), stripped).otherwise(token)
    return lower_case(stripped)


def lower_case(text: Column) -> Column:
    """Lowercase ``text`` using the UNICODE collation, as the default depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def words_of(text: Column | str, strip_pattern: str = DEFAULT_STRIP_PATTERN) -> Column:
    """Return the normalized tokens of ``text`` in order, or null for null text."""
    return F.transform(
        tokens_of(text), lambda token: normalize_token(token, strip_pattern)
    )


def is_plain_word(word: str) -> Column:
    """Check whether ``word`` is non-empty and contains only a-z, 0-9 and the pound sign."""
    return F.col(word).rlike(r"\A[a-z0-9£]+\z")


def lines_of(text: Column | str) -> Column:
    """Split file contents into lines, ignoring one trailing line break; null if null or empty."""
    line_break = r"(?:\r\n|\r|\n)"
    body = F.regexp_replace(text, line_break + r"\z", "")
    return F.when(F.octet_length(text) > 0, F.split(body, line_break))
