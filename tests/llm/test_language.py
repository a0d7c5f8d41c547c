import zlib
from collections import Counter
from functools import cache, reduce
from itertools import combinations
from random import Random

import numpy as np
import pytest

from termloom.errors import ModelTooLargeError
from termloom.llm import queries
from termloom.llm.language import (
    LanguageModel,
    generate_codewords,
    decoding_losses,
    fit_language_model,
    identify_languages,
    drop_unidentified,
)
from tests.llm.support import collect_by_id, documents, generate_text, read_sample_table
from tests.support import to_multiset

# Synthetic test languages with disjoint alphabets.
ALPHABETS = {
    "aa": "abcdefgh",
    "bb": "ijklmnop",
    "cc": "αβγδεζηθ",
    "dd": "水火木金土日月山",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(9)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "abc", None),
        (2, "123", "digits"),
        (3, "", "bb"),
    ]
    return fit_language_model(documents(spark, rows + rows + edge_case_rows))


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 7, 40, 200])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(n_languages):
    codes = generate_codewords(n_languages)
    assert (np.ptp(codes, axis=0) == 2).all()
    assert min((left != right).mean() for left, right in combinations(codes, 2)) > 0.25


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codes = generate_codewords(5)
    margins = codes[[2]] * np.where(np.arange(15) < 3, -1.0, 1.0)
    uniform_model = LanguageModel(
        list("abcde"), codes, None, np.full(codes.shape, 1 / 15)
    )
    assert decoding_losses(uniform_model, margins).argmin() == 2

    unreliable_bits = np.flatnonzero(codes[2] != codes[3])[:5]
    margins = codes[[2]].astype(float)
    bit_weights = uniform_model.trust.copy()
    margins[0, unreliable_bits] *= -1
    bit_weights[2] = np.where(np.isin(np.arange(15), unreliable_bits), 0, 0.1)
    assert decoding_losses(uniform_model, margins).argmin() == 3
    assert (
        decoding_losses(
            LanguageModel(uniform_model.languages, codes, None, bit_weights), margins
        ).argmin()
        == 2
    )


def test_handles_edge_case_and_ambiguous_texts(spark, model):
    aa_text, bb_text = (
        generate_text(50, 400, ALPHABETS[lang]) for lang in ("aa", "bb")
    )
    long_text = f"{aa_text} {generate_text(51, 200_000, ALPHABETS['cc'])}"
    texts = [
        None,
        "",
        "12 + 3 ́",
        aa_text.upper(),
        long_text,
        "水火木" * 90_000,
        f"{aa_text} {bb_text}",
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, bb_text), (None, bb_text)])
    actual = collect_by_id(identify_languages(docs_df, model))
    assert [actual[n].lang_pred for n in range(6)] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "dd",
    ]
    assert [actual[n].score for n in range(3)] == [0, 0, 0] and actual[3].score > 0.9
    assert [n for n in actual if actual[n].ambiguous] == [6] and actual[6].score < 0.6
    assert {actual[6].lang_pred, actual[6].runner_up} == {"aa", "bb"}
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert to_multiset(identified_df.select("doc_id")) == to_multiset(
        [(3,), (4,), (5,), (None,), (None,)]
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_fit_with_zero_one_or_too_many_languages(spark):
    docs_df = documents(spark, [(1, "abc", "aa")])
    assert to_multiset(
        identify_languages(docs_df, fit_language_model(docs_df))
    ) == to_multiset([(1, "aa", 1.0, None, False)])
    empty_model = fit_language_model(documents(spark, []))
    assert to_multiset(identify_languages(docs_df, empty_model)) == to_multiset(
        [(1, "und", 0.0, None, False)]
    )
    unlabelled_df = documents(spark, [(1, "abc"), (2, "12"), (3, None)])
    assert to_multiset(
        drop_unidentified(unlabelled_df, empty_model).select("doc_id")
    ) == to_multiset([(1,)])
    assert fit_language_model(docs_df, max_languages=1).languages == ["aa"]
    with pytest.raises(ModelTooLargeError):
        fit_language_model(docs_df, max_languages=0)


def reference_ngram_buckets(text):
    """Yield hash buckets for character n-grams (n <= 4), counting word boundaries as characters."""
    for word in filter(
        None, ("".join(filter(str.isalpha, token)) for token in text.lower().split())
    ):
        for start, end in combinations(range(len(word) + 3), 2):
            if (ngram := f" {word} "[start:end]) != " " and len(ngram) <= 4:
                yield reduce(
                    lambda h, c: (h + ord(c)) * 0x9E3779B97F4A7C15 % 2**64, ngram, 0
                ) >> 46


def test_predictions_match_brute_force(spark):
    alphabets = {"aa": "abcdeé", "bb": "abcdfg", "cc": "abefgh"}
    rows = [
        (n, generate_text(n, 12, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(15)
    ]
    rows.append((99, generate_text(99, 40, alphabets["aa"]).replace(" ", "-"), "aa"))
    counts = {lang: Counter() for lang in alphabets}
    for _, text, lang in rows:
        counts[lang].update(reference_ngram_buckets(text))
    codes = generate_codewords(3)
    smoothing = 3 / sum(counter.total() for counter in counts.values())

    @cache
    def compute_weights(bucket):
        freqs = np.array(
            [counter[bucket] / counter.total() for counter in counts.values()]
        )
        log_freqs = np.log(freqs + 0.01 * freqs.mean() + smoothing)
        return np.array(
            [max(log_freqs[signs > 0]) - max(log_freqs[signs < 0]) for signs in codes.T]
        )

    def compute_margins(text):
        buckets = list(reference_ngram_buckets(text))
        return sum(map(compute_weights, buckets)) / (len(buckets) + 8)

    scale = np.abs([compute_margins(text) for _, text, _ in rows]).mean()
    bit_weights = [
        1
        + sum(
            compute_margins(text) * code > 0 for _, text, label in rows if label == lang
        )
        for lang, code in zip(alphabets, codes)
    ]
    texts = [
        generate_text(n, n % 30 + 1, "abcdefgH").replace(" ", " " * (n % 2))
        for n in range(100, 160)
    ]
    fitted_model = fit_language_model(documents(spark, rows))
    result_df = identify_languages(documents(spark, enumerate(texts)), fitted_model)
    for doc_id, predicted, score, _, ambiguous in result_df.collect():
        bit_losses = np.exp(
            -codes * (compute_margins(texts[doc_id]) / scale).clip(-3, 3)
        )
        losses = np.average(bit_losses, axis=1, weights=bit_weights)
        assert predicted == list(alphabets)[losses.argmin()]
        assert score == pytest.approx(1 / sum((losses.min() / losses) ** 4), rel=1e-4)
        assert ambiguous == (sorted(losses)[1] < 1.05 * losses.min())


def test_accuracy_on_related_languages_with_class_imbalance(spark):
    """Classify 20 synthetic languages in four families, with mostly shared words in each family."""
    rng, rows = Random(4), []
    for lang_id in range(20):
        words = f"{generate_text(lang_id % 4, 200)} {generate_text(100 + lang_id, 100)}".split()
        texts = (" ".join(rng.choices(words, k=40)) for _ in range(30 + 10 * lang_id))
        rows += [(n, text, f"l{lang_id}") for n, text in enumerate(texts)]
    fitted_model = fit_language_model(
        documents(spark, [row for row in rows if row[0] >= 15])
    )
    held_out = [(int(lang[1:]), text) for n, text, lang in rows if n < 15]
    predictions = identify_languages(documents(spark, held_out), fitted_model).collect()
    assert np.mean([row.lang_pred == f"l{row.doc_id}" for row in predictions]) > 0.97
    assert np.mean([row.ambiguous for row in predictions]) < 0.05


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert {row.doc_id: row.held_out for row in predictions} == expected_held_out
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
