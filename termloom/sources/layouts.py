"""Text layouts for saved matrices, totals and weights, with line formatting and parsing."""

from dataclasses import dataclass, replace
from functools import reduce
from itertools import zip_longest
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import with_optimizer_barrier
from termloom.functions.text import split_on

# The ASCII whitespace that delimits fields, and the null literal for an unlisted document's id.
FIELD_SEPARATORS = " \t\x0b\f"
NULL_TEXT = "null"

_INTEGER = "[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_SPACE = f"[{FIELD_SEPARATORS}]"


@dataclass(frozen=True)
class Field:
    """A field in a line, with its column name, regex pattern and Spark type."""

    name: str
    pattern: str = _INTEGER
    data_type: str = "long"
    nullable: bool = False

    def holds_value(self, text: Column) -> Column:
        """Return whether ``text`` represents a non-null value."""
        return text != NULL_TEXT if self.nullable else F.lit(True)


@dataclass(frozen=True)
class Layout:
    """The fields of a line and the separators written between them.

    Readers accept any whitespace between fields and ignore extra fields. Only a ``tab_keyed``
    layout requires exactly one tab after the first field.
    """

    fields: tuple[Field, ...]
    separators: tuple[str, ...]
    tab_keyed: bool = False

    @property
    def columns(self) -> list[str]:
        """The field names, in order."""
        return [field.name for field in self.fields]

    def with_text_ids(self, *names: str) -> "Layout":
        """Return a copy with the fields in ``names`` (both ids by default) typed as strings."""
        overrides = {"pattern": f"[^{FIELD_SEPARATORS}]++", "data_type": "string"}
        names = names or ("term_id", "doc_id")
        fields = (
            replace(f, **overrides) if f.name in names else f for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def with_named_documents(self) -> "Layout":
        """Return a copy with string document ids, where ``null`` is an ordinary name."""
        fields = (
            replace(field, nullable=False)
            for field in self.with_text_ids("doc_id").fields
        )
        return replace(self, fields=tuple(fields))


_TERM_ID_FIELD = Field("term_id")
_DOC_ID_FIELD = Field("doc_id", f"(?:{_INTEGER}|{NULL_TEXT})", nullable=True)

COUNTS = Layout((_TERM_ID_FIELD, _DOC_ID_FIELD, Field("freq")), (" ", "\t"))
PRUNED = Layout(
    (_TERM_ID_FIELD, _DOC_ID_FIELD, Field("freq")), ("\t", " "), tab_keyed=True
)
TOTALS = Layout((_TERM_ID_FIELD, Field("total_freq")), ("\t",))
WEIGHTS = Layout(
    (_TERM_ID_FIELD, _DOC_ID_FIELD, Field("weight", _DECIMAL, "float")), (" ", "\t")
)
TFIDF = Layout(
    (_TERM_ID_FIELD, _DOC_ID_FIELD, Field("tfidf", _DECIMAL, "float")), ("\t", "\t")
)

LAYOUTS_BY_NAME = {
    "counts": COUNTS,
    "pruned": PRUNED,
    "totals": TOTALS,
    "weights": WEIGHTS,
    "tfidf": TFIDF,
}


def format_line(layout: Layout) -> Column:
    """Format a row as a line in ``layout``. Weights keep enough precision to round-trip."""
    parts = []
    for separator, name in zip(("", *layout.separators), layout.columns):
        parts += [
            F.lit(separator),
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_TEXT)),
        ]
    return F.concat(*parts)


def split_formatted_line(line: str, layout: Layout) -> list[Column]:
    """Invert :func:`format_line` by splitting on the exact separators, without regex parsing."""
    remainder, values = F.col(line), []
    for field, separator in zip_longest(layout.fields, layout.separators):
        text = remainder
        if separator:
            text = F.substring_index(remainder, separator, 1)
            remainder = F.substr(remainder, F.instr(remainder, separator) + 1)
        values.append(
            F.when(field.holds_value(text), text.cast(field.data_type)).alias(
                field.name
            )
        )
    return values


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the ``line`` column, adding its typed fields and a rejection ``reason``.

    Valid lines have a null reason. Invalid lines have null fields and the first matching reason of
    ``blank``, ``indented``, ``too_few_fields``, ``bad_separator`` and ``bad_number``.
    """
    line, raw_fields = F.col("line"), F.col("_texts")
    split_lines = lines.withColumns(
        {
            "_texts": split_on(line, FIELD_SEPARATORS),
            "_well_formed": line.rlike(_build_line_regex(layout)),
        }
    )

    values = {}
    validity_checks = [F.col("_well_formed")]
    for index, field in enumerate(layout.fields):
        text = F.get(raw_fields, index)
        has_value = F.col("_well_formed") & field.holds_value(text)
        values[field.name] = F.when(has_value, text.try_cast(field.data_type))
        validity_checks.append(F.col(field.name).isNotNull() | ~has_value)
    typed = split_lines.withColumns(values).withColumn(
        "_good", reduce(and_, validity_checks)
    )

    is_valid = F.col("_good")
    result = F.struct(
        *(F.when(is_valid, F.col(name)).alias(name) for name in layout.columns),
        F.when(is_valid, None)
        .otherwise(_get_rejection_reason(layout, line, raw_fields))
        .alias("reason"),
    )
    parsed = typed.select(
        *lines.columns, with_optimizer_barrier(result).alias("_parsed")
    )
    return parsed.select(*lines.columns, "_parsed.*")


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_lines`, without their raw text."""
    return parsed.filter("reason IS NULL").drop("line", "reason")


def select_rejected_lines(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return the rejected rows from :func:`parse_lines` with their source, raw text and reason."""
    return parsed.filter("reason IS NOT NULL").drop(*layout.columns)


def _build_line_regex(layout: Layout) -> str:
    first_pattern, *other_patterns = (field.pattern for field in layout.fields)
    key_separator = "\t" if layout.tab_keyed else f"{_SPACE}++"
    return (
        rf"\A{first_pattern}{key_separator}"
        + f"{_SPACE}++".join(other_patterns)
        + rf"(?:{_SPACE}|\z)"
    )


def _get_rejection_reason(layout: Layout, line: Column, raw_fields: Column) -> Column:
    reason = (
        F.when(line.isNull() | (F.size(raw_fields) == 0), "blank")
        .when(line.rlike(rf"\A{_SPACE}"), "indented")
        .when(F.size(raw_fields) < len(layout.fields), "too_few_fields")
    )
    if layout.tab_keyed:
        single_tab_pattern = rf"\A[^{FIELD_SEPARATORS}]++\t[^{FIELD_SEPARATORS}]"
        reason = reason.when(~line.rlike(single_tab_pattern), "bad_separator")
    return reason.otherwise("bad_number")
