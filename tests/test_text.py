import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings, strategies

from termloom.functions.stemming import porter_stem
from termloom.functions.text import lines_of, tokens_of, words_of
from termloom.operators import corpus, counting, words
from termloom.queries import core, sql, text
from tests.support import to_multiset, make_df, make_lexicon, fetch_sql_rows


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, [(value,) for value in texts], "text string")
    return [row[0] for row in df.select(column_fn("text")).collect()]


def plain_words(line):
    tokens = re.findall("[^ \t\n\r\f]+", line or "")
    return [re.sub("/[^A-Z0-9£]/ig", "", token).lower() for token in tokens]


def test_tokenizer_splits_only_on_five_whitespace_delimiters(spark):
    texts = [" a\x0bb c\xa0d\fe\r\nf\tg ", "", " \t", None]
    assert apply_to_texts(spark, tokens_of, texts) == [
        ["a\x0bb", "c\xa0d", "e", "f", "g"],
        [],
        [],
        None,
    ]


def test_normalization_strips_pattern_before_lowercasing_and_preserves_punctuation(
    spark,
):
    line = "Profit, ga/x/igme ga/X/igme /-/ig £5M ÉCOLE ΟΔΟΣ"
    expected = ["profit,", "game", "ga/x/igme", "", "£5m", "école", "οδος"]
    assert apply_to_texts(spark, words_of, [line]) == [expected]


def test_lowercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert apply_to_texts(spark, words_of, ["ÉLITE"]) == [["élite"]]
    finally:
        locale.setDefault(original_locale)


TEXT_FRAGMENT_STRATEGY = strategies.sampled_from(
    [*" \t\n\r\f\x0b\xa0/aZ9£Ü🙂İ", "/ig", "/q/ig"]
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(TEXT_FRAGMENT_STRATEGY, max_size=30).map("".join), min_size=20
    )
)
def test_words_match_reference_regex_tokenizer(spark, texts):
    assert apply_to_texts(spark, words_of, texts) == list(map(plain_words, texts))


def test_trailing_newline_does_not_add_empty_line(spark):
    texts = ["a\r\nb\rc\n", "a\n\n", "\n", "a", "", None]
    expected = [["a", "b", "c"], ["a", ""], [""], ["a"], None, None]
    assert apply_to_texts(spark, lines_of, texts) == expected


def test_doc_key_combines_parent_directory_and_filename_before_first_dot(spark):
    paths = ["a b/3 +4.txt", "x/sport/001.v2.txt", "c.d/name", "e/.rc", "_f/g/h.txt"]
    files_df = corpus.list_files(
        make_df(spark, [(path, 1) for path in paths], "article_lines")
    )
    assert {row.doc_key: row.is_hidden for row in files_df.collect()} == {
        "a b.3 +4": False,
        "sport.001": False,
        "c.d.name": False,
        "e.": True,
        "g.h": True,
    }


@pytest.mark.parametrize("inline_limit", [0, 100], ids=["joined", "inlined"])
def test_strip_stopwords_preserves_word_order_and_duplicate_rows(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(words, "MAX_INLINE_STOP_WORDS", inline_limit)
    rows = [(1, "z The b the NULL z"), (1, "z The b the NULL z"), (2, "the"), (3, None)]
    lexicon = make_lexicon(spark, stop_words=["the", "the", None, "NULL", "b "])
    stripped_df = words.strip_stopwords(
        make_df(spark, rows, "line_no long, text string"), lexicon
    )
    duplicate_row = (1, ["z", "b", "null", "z"], 2)
    assert sorted(map(tuple, stripped_df.collect())) == [
        duplicate_row,
        duplicate_row,
        (2, [], 1),
        (3, [], 0),
    ]


def test_empty_stop_list_removes_no_words(spark):
    stripped_df = words.strip_stopwords(
        make_df(spark, [("a b",)], "text string"), make_lexicon(spark)
    )
    assert tuple(stripped_df.first()) == (["a", "b"], 0)


# Examples from Porter's paper as word:stem pairs, with every step of the algorithm applied.
STEMS = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic
    operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous
    formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form
    formalize:formal electriciti:electr electrical:electr hopeful:hope goodness:good revival:reviv
    allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust
    defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
    adoption:adopt homologou:homolog communism:commun activate:activ angulariti:angular
    homologous:homolog effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas
    controll:control roll:roll generalizations:gener oscillators:oscil
"""


def test_porter_stem_matches_published_examples():
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert {word: porter_stem(word) for word in expected} == expected


def test_porter_stem_uses_original_rules_and_leaves_ineligible_words_unchanged():
    assert [porter_stem(word) for word in ("apology", "possibly")] == [
        "apologi",
        "possibli",
    ]
    unchanged_words = [
        "",
        "as",
        "is",
        "£5s",
        "cafés",
        "4ing",
        "agreement",
        "opinion",
        "ing",
        "eed",
    ]
    assert list(map(porter_stem, unchanged_words)) == unchanged_words


def test_stop_words_are_removed_only_before_stemming(spark):
    lexicon = make_lexicon(spark, ["will"], ["will", "compani"], ["a.1"])
    line = "will willing Wills, company's companies"
    lines_df = make_df(spark, [("a/1.txt", 1, line)], "article_lines")
    matrix_df = counting.stemmed_term_document_matrix(lines_df, lexicon)
    assert to_multiset(matrix_df) == to_multiset([(1, 1, 2), (2, 1, 2)])


def test_stemmed_matrix_matches_per_token_stemming(spark, awkward_dir):
    occurrences_sql = f"""
        WITH {sql.corpus_ctes(strip_pattern="[^A-Za-z0-9£]")} SELECT word, doc_id
        FROM words ANTI JOIN stop_list USING (word) LEFT JOIN doc_ids USING (doc_key)"""
    term_ids = dict(
        fetch_sql_rows(
            awkward_dir, "SELECT term, max(line_no) FROM term_dictionary GROUP BY 1"
        )
    )
    counts = Counter(
        (term_ids.get(porter_stem(word)), doc_id)
        for word, doc_id in fetch_sql_rows(awkward_dir, occurrences_sql)
    )
    expected = [(*cell, freq) for cell, freq in counts.items() if cell[0]]
    assert to_multiset(
        core.stemmed_term_document_matrix(spark, awkward_dir)
    ) == to_multiset(expected)


def test_hashed_matrix_matches_per_token_hashing(spark, awkward_dir):
    counts = Counter(
        (doc_id, zlib.crc32(word.encode()) % 262144)
        for doc_id, doc_text in fetch_sql_rows(
            awkward_dir, "SELECT doc_id, text FROM documents"
        )
        for word in plain_words(doc_text)
    )
    expected = [(*cell, freq) for cell, freq in counts.items()]
    assert to_multiset(
        text.build_hashed_term_document_matrix(spark, awkward_dir)
    ) == to_multiset(expected)
