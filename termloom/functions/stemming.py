"""Porter stemmer. See M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix rules in the paper's order, written as "suffix>replacement" or a bare suffix to delete.
_STEP_1A = "sses>ss ies>i ss>ss s"
_STEP_2 = (
    "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e "
    "ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous "
    "aliti>al iviti>ive biliti>ble"
)
_STEP_3 = "icate>ic ative alize>al iciti>ic ical>ic ful ness"
_STEP_4 = (
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)


def _parse_rules(text: str) -> dict[str, str]:
    pairs = (rule.partition(">")[::2] for rule in text.split())
    return dict(sorted(pairs, key=lambda pair: -len(pair[0])))


_PLURALS, _COMPOUNDS, _DERIVATIONS, _RESIDUES = map(
    _parse_rules, (_STEP_1A, _STEP_2, _STEP_3, _STEP_4)
)
_STEMMABLE = re.compile("[a-z]{3,}")


def _consonant_vowel_pattern(word: str) -> str:
    """Encode ``word`` as consonants and vowels: "toy" is "cvc", "syzygy" is "cvcvcv"."""
    pattern = []
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
        pattern.append("v" if is_vowel else "c")
    return "".join(pattern)


def _measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _ends_in_short_syllable(stem: str) -> bool:
    return _consonant_vowel_pattern(stem).endswith("cvc") and stem[-1] not in "wxy"


def _replace_longest_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    suffix = next(filter(word.endswith, rules), None)
    if suffix is None:
        return word
    stem = word.removesuffix(suffix)
    if _measure(stem) < min_measure or (
        suffix == "ion" and not stem.endswith(("s", "t"))
    ):
        return word
    return stem + rules[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = re.sub("(?:ed|ing)$", "", word)
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(stem[-1] * 2) and _consonant_vowel_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _measure(stem) == 1 and _ends_in_short_syllable(stem) else stem


def _apply_step_5(word: str) -> str:
    if word.endswith("e"):
        stem = word[:-1]
        if _measure(stem) > (1 if _ends_in_short_syllable(stem) else 0):
            word = stem
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def porter_stem(word: str) -> str:
    """Stem a word of three or more letters a-z; return any other word unchanged."""
    if not _STEMMABLE.fullmatch(word):
        return word
    word = _strip_participle(_replace_longest_suffix(word, _PLURALS, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((_COMPOUNDS, 1), (_DERIVATIONS, 1), (_RESIDUES, 2)):
        word = _replace_longest_suffix(word, rules, min_measure)
    return _apply_step_5(word)


def stem_column(word: str) -> Column:
    """Apply :func:`porter_stem` as a UDF. It runs in Python, so use it on distinct words only."""

    @F.pandas_udf("string")
    def stem(words: pd.Series) -> pd.Series:
        return words.map(porter_stem, na_action="ignore")

    return stem(word)
