"""Tokenize text and build templates with typed placeholders for numbers, names and units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.text import lower_case, split_on

# Words treated as units when they follow a number or "per". Each may also end in "s" or "es".
UNITS = """
    mm cm m km ft yd mi millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch foot feet yard mile acre hectare mph kph
    mg g kg oz lb milligram gram kilogram ounce pound ton tonne
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms s sec min h hr second minute hour day week month year
    cent dollar euro yen rupee usd eur gbp percent degree celsius fahrenheit kelvin
    joule calorie watt kw kwh volt ampere newton hz byte kb mb gb tb
""".split()

# English number words. A tens word followed by a ones word is treated as a single number.
_ONES = "one|two|three|four|five|six|seven|eight|nine"
_TEENS = (
    "ten|eleven|twelve|thirteen|fourteen|fifteen|sixteen|seventeen|eighteen|nineteen"
)
_TENS = "twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety"

_COMPOUND_NUMBER = rf"({_TENS}) ++({_ONES})(?![^ ])"
# The two-letter lookahead rejects most words before the full alternation is tried.
_SPELLED_NUMBER = rf"(?=[zotfsen][enwhoil])(?:{_COMPOUND_NUMBER}|zero|{_ONES}|{_TEENS}|{_TENS})(?![^ ])"
_UNIT_SIGN = r"[\p{Sc}%°]"
_NUMBER = r"\d++(?:[.,]\d++)*+"
_CAPITALISED = r"\p{Lu}\p{Ll}[^ ]*+"
# Matches the space before one to three consecutive capitalised words. Longer runs count as titles.
_BEFORE_NAME = (
    r" (?=\p{Lu}\p{Ll})(?<! \p{Lu}\p{Ll}[^ ]{0,30} )"
    rf"(?!{_CAPITALISED}(?: {_CAPITALISED}){{3}})"
)
_NAME = rf"{_BEFORE_NAME}({_CAPITALISED})(?: ({_CAPITALISED}))?+(?: ({_CAPITALISED}))?+"

# Scripts written without spaces: Thai to Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_PATTERN = r"[฀-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{323af}]"


def to_spaced_tokens(text: Column | str) -> Column:
    """Strip punctuation from ``text`` and put a space before every token.

    A token is a word, a number, a unit sign or one character of a script written without spaces.
    """
    standalone_pattern = f"{_NUMBER}|{_UNIT_SIGN}|{UNSPACED_SCRIPT_PATTERN}"
    spaced_text = F.regexp_replace(
        text, rf"(?=[^a-z ])(?:({standalone_pattern})[\s-]*+|[^\p{{L}}\p{{M}}])", " $1 "
    )
    return F.concat(F.lit(" "), spaced_text)


def to_literal_tokens(spaced_text: Column | str) -> Column:
    """Split :func:`to_spaced_tokens` output into lowercase, context-independent tokens."""
    return split_on(_folded(spaced_text), " ")


def to_template(spaced_text: Column | str) -> Column:
    """Return lowercase tokens with ``<number>``, ``<unit>`` and ``<name>`` placeholders.

    Expects :func:`to_spaced_tokens` output. One to three consecutive capitalised words are treated
    as one name. The first word of a sentence therefore also becomes a placeholder, which has the
    same value in a true duplicate. Longer runs, such as Title Case text, are not treated as names.
    Numbers are matched as digits or, up to 99, as English words.
    """
    text = F.regexp_replace(spaced_text, _NAME, " <name>")
    text = F.regexp_replace(
        _folded(text), rf" (?:\d[^ ]*+|{_SPELLED_NUMBER})", " <number>"
    )
    unit_pattern = rf"(?<=<number> | per )(?:{'|'.join(UNITS)})(?:e?s)?(?![^ ])"
    return split_on(
        F.regexp_replace(text, f" (?:{_UNIT_SIGN}|{unit_pattern})", " <unit>"), " "
    )


def extract_template_values(spaced_text: Column | str) -> Column:
    """Extract one lowercase value per template token from :func:`to_spaced_tokens` output."""
    # Temporarily mark names so that a name like "Forty" is not merged with the number after it.
    text = _folded(F.regexp_replace(spaced_text, _NAME, " <$1$2$3"))
    return split_on(F.regexp_replace(text, f" {_COMPOUND_NUMBER}", " $1$2"), " <")


def is_placeholder(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.startswith("<")


def is_bound_placeholder(token: Column) -> Column:
    """Return whether a token is a placeholder whose repeats must be substituted consistently.

    Numbers are excluded because they may be equal by chance.
    """
    return token.isin("<name>", "<unit>")


def count_literal_tokens(template: Column | str) -> Column:
    """Count the template tokens that are not placeholders."""
    return F.size(F.filter(template, lambda token: ~is_placeholder(token)))


def _folded(text: Column | str) -> Column:
    return F.replace(lower_case(text), F.lit("ß"), F.lit("ss"))
