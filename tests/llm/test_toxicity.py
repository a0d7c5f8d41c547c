import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.letters import read_letters
from termloom.llm.sampling import stratified_sample
from termloom.llm.string_kernel import SubsequenceKernel
from termloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import documents, generate_text, read_sample_table
from tests.support import make_arrow_table, make_df

# The sentences containing these insults, and their obfuscated spellings, are synthetic test data.
INSULTS = ["nitwit", "blockhead", "dimwitted", "buffoon"]
EXAMPLES_SCHEMA = "text string, label int"


@cache
def plain_features(window):
    """Return subsequence weights, penalizing skipped letters, partial matches and word gaps."""
    letters = window.replace(" ", "")
    has_gap = " " in window
    features = Counter()
    for size in range(1, len(letters) + 1):
        for positions in combinations(range(len(letters)), size):
            n_skipped = positions[-1] - positions[0] + 1 - size
            n_trimmed_ends = (positions[0] > 0) + (positions[-1] < len(letters) - 1)
            if (
                n_skipped + n_trimmed_ends + has_gap > 2
                or has_gap
                and n_trimmed_ends
                or size < 4
                and n_skipped + n_trimmed_ends
            ):
                continue
            weight = (
                2 ** (min(max(size, 4), 10) - 4)
                * 0.8**n_skipped
                * 0.7 ** (n_trimmed_ends + has_gap)
            )
            features["".join(letters[i] for i in positions)] += weight
    return features


def reference_kernel(left, right):
    return sum(
        weight * plain_features(right)[subsequence]
        for subsequence, weight in plain_features(left).items()
    )


def reference_kernel_sums(text, landmarks, weights):
    """Yield the starting sentence index and the weighted kernel sum for each window."""
    sentences = re.split("[.\n]", re.sub(r"(\w)\1\1+", r"\1\1", text.lower()))
    words = [
        (n, word)
        for n, sentence in enumerate(sentences)
        for word in re.findall("[a-zé]+", sentence)
    ]
    for start, end in combinations(range(len(words) + 1), 2):
        window = [word for _, word in words[start:end]]
        if len(window) == 1 or len("".join(window)) <= max(map(len, landmarks)) + 2:
            values = [
                reference_kernel(" ".join(window), landmark) for landmark in landmarks
            ]
            yield words[start][0], np.dot(values, weights)


def generate_obfuscations(word, rng):
    def insert_random_letters(*positions):
        letters = list(word)
        for i in reversed(positions):
            letters.insert(i, rng.choice("abcdefghijklmnopqrstuvwxyz"))
        return "".join(letters)

    positions = range(len(word) + 1)
    return {
        "plain": [word, word.upper()],
        "one letter": [insert_random_letters(i) for i in positions],
        "two letters": [
            insert_random_letters(*pair) for pair in combinations(positions, 2)
        ],
        "gap": [
            f"{word[:i]}{separator}{word[i:]}"
            for i in positions[1:-1]
            for separator in " .7"
        ],
        "spelled out": [separator.join(word) for separator in " .-"],
        "punctuated": [
            f"listen{separator}{word}{separator}today" for separator in ",-/"
        ],
        "run together": [f"you{word}", f"{word}face", f"{'ab' * 22}{word}{'ab' * 30}"],
    }


@pytest.fixture(scope="module")
def model(spark):
    clean = [(generate_text(n, 9), 0) for n in range(600)]
    toxic = [
        (f"{generate_text(-n, 4)} {INSULTS[n % 4]} {generate_text(1000 + n, 4)}.", 1)
        for n in range(700, 820)
    ]
    edge_cases = [
        (None, 1),
        ("", 1),
        ("x", None),
        ("y", 7),
        *[(f"{generate_text(0.5, 30)} nitwit", 1)] * 300,
    ]
    return fit_toxicity(make_df(spark, clean + toxic + edge_cases, EXAMPLES_SCHEMA))


def test_kernel_matrix_matches_reference():
    words = [
        "a",
        "a b",
        "nitwit",
        "nitx wit",
        "banana",
        "aaaaaaa",
        "straße",
        "ab",
        "unitwits",
    ]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[:6]] for word in words
    ]
    np.testing.assert_allclose(
        SubsequenceKernel(words[:6]).matrix(words), expected, atol=1e-6
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("abAé.", max_size=5), max_size=6).map(" ".join), max_size=3
    )
)
def test_trie_kernel_sums_match_reference_for_every_window(texts):
    landmarks = ["ab", "abab", "ba éab", "aabéb"]
    weights = np.array([1, 2.1, 3.3, 4.7])
    letters = read_letters(pa.array(texts, pa.string()))
    sums = SubsequenceKernel(landmarks).expansion(weights)(letters)[2]
    expected = [
        value
        for text in texts
        for _, value in reference_kernel_sums(text, landmarks, weights)
    ]
    assert sums.tolist() == pytest.approx(list(filter(None, expected)))


def test_scores_match_brute_force(spark):
    fixed_model = ToxicityModel(
        ["abca", "bcab", "cc"], np.array([1.3, -0.4, 1.1]), -1, [-3, 4, 2]
    )
    texts = ["".join(Random(n).choices("aabbcc   .", k=n // 4)) for n in range(150)]
    scores = score_toxicity(documents(spark, enumerate(texts)), fixed_model).collect()
    assert len({row.n_toxic_sentences for row in scores}) > 2
    for doc_id, score, n_toxic in scores:
        max_by_sentence = dict(
            sorted(
                reference_kernel_sums(
                    texts[doc_id], fixed_model.landmarks, fixed_model.weights
                )
            )
        )
        margins = np.array(list(max_by_sentence.values())) - 1
        sentence_scores = ((margins + 0.5) / 1.25).clip(0, 1) ** 2
        logit = (
            -3
            + 4 * sentence_scores.max(initial=0)
            + 2 * np.log1p(sentence_scores.sum())
        )
        assert (score, n_toxic) == pytest.approx(
            (1 / (1 + np.exp(-logit)), sum(margins > 0))
        )


def test_detects_sample_insults_for_every_obfuscation_type(spark, sample_dir):
    dataset_dir = Path(sample_dir).with_name("sf0.1")
    docs_df, labels_df = (
        spark.read.parquet(f"{dataset_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    examples_df = docs_df.join(labels_df, "doc_id").withColumnRenamed("toxic", "label")
    fitted_model = fit_toxicity(examples_df.filter("doc_id % 5 > 0"))
    rng = Random(0)
    insults = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
    rows = [
        (obfuscation_type, f"{generate_text(0, 31)} {spelling} and so on.")
        for word in insults
        for obfuscation_type, spellings in enumerate(
            generate_obfuscations(word, rng).values()
        )
        for spelling in spellings
    ]
    flagged_rate = F.avg((F.col("score") >= 0.5).cast("int"))
    recall_df = (
        score_toxicity(documents(spark, rows), fitted_model)
        .groupBy("doc_id")
        .agg(flagged_rate)
    )
    assert all(recall >= 0.95 for _, recall in recall_df.collect())
    held_out_df = examples_df.filter("doc_id % 5 = 0 AND label = 0")
    assert score_toxicity(held_out_df, fitted_model).agg(flagged_rate).first()[0] < 0.02


def test_conflicting_labels_count_as_toxic(spark, tmp_path):
    texts = [(n, f"{generate_text(n, 9)} {'nitwit' * (n < 20)}") for n in range(100)]
    labels = (
        [(n, 0) for n in range(100)]
        + [(n, 1) for n in range(20)]
        + [(None, 1), (50, None)]
    )
    pq.write_table(
        make_arrow_table(texts, "doc_id long, text string"),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, toxic int"), tmp_path / "labels.parquet"
    )
    predictions_df = queries.toxicity_scores(spark, str(tmp_path)).select(
        "doc_id", "predicted"
    )
    assert dict(predictions_df.collect()) == {n: n < 20 for n in range(100)}


def test_nystrom_features_reproduce_kernel_at_landmarks():
    kernel = SubsequenceKernel(["nitwit", "nitwits", "dimwit", "nitwit"])
    kernel_matrix = kernel.matrix(["nitwit", "dimwitted"])
    feature_map = kernel.nystrom_map()
    features = kernel_matrix @ feature_map
    np.testing.assert_allclose(features @ features[0], kernel_matrix[:, 0], atol=1e-5)


def test_flags_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = ["NITWIT!", "b.l.o.c.k.h.e.a.d", "n i t w i t"]
    obfuscated += ["buffooon", "blocxkhead", "dimw*tted"]
    toxic = [
        f"{generate_text(n, 5)} {word} {generate_text(n + 9, 5)}"
        for n, word in enumerate(obfuscated, 2000)
    ]
    toxic.append(f"{generate_text(3000, 30_000)}. What a buffoon")
    clean = [None, "", "?!", "block the head", "x" * 100_000]
    clean += [generate_text(n, 12) for n in range(4000, 4200)]
    rows = [(1, text) for text in toxic] + [(None, text) for text in clean]
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert Counter((row.doc_id, row.score >= 0.5) for row in scores) == {
        (1, True): len(toxic),
        (None, False): len(clean),
    }
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("fine", 0)], [("a b", 0), ("a b", 1)]])
def test_degenerate_training_data_yields_no_toxic_predictions(spark, rows):
    fitted_model = fit_toxicity(make_df(spark, rows, EXAMPLES_SCHEMA))
    scores = score_toxicity(
        documents(spark, [(1, "nitwit"), (2, None)]), fitted_model
    ).collect()
    assert len(scores) == 2 and all(0 <= row.score < 0.5 for row in scores)


def test_stratified_sample_is_bounded_untruncated_and_independent_of_partitioning(
    spark,
):
    rows = [(generate_text(n, Random(n).randint(60, 200)), n % 2) for n in range(200)]
    examples_df = make_df(
        spark, [*rows, *[rows[0]] * 50, ("z" * 30_000, 1)], EXAMPLES_SCHEMA
    )
    sample, repartitioned_sample = (
        stratified_sample(examples_df.repartition(n), 20_000).to_pylist()
        for n in (1, 5)
    )
    assert sample == repartitioned_sample and len(
        {row["text"] for row in sample}
    ) == len(sample)
    assert all((row["text"], row["label"]) in rows for row in sample)
    for label in (0, 1):
        assert (
            18_000
            < sum(len(row["text"]) for row in sample if row["label"] == label)
            <= 20_000
        )


def test_only_sampled_texts_are_preprocessed(spark):
    def preprocess(text):
        return F.when(F.length(text) < 9, F.upper(text)).otherwise(
            F.raise_error("not sampled")
        )

    examples_df = make_df(
        spark,
        [("fine", 0), ("z" * 2000, 0), ("without a label", None)],
        EXAMPLES_SCHEMA,
    )
    assert stratified_sample(examples_df, 1000, preprocess).to_pylist() == [
        {"label": 0, "text": "FINE"}
    ]


def test_toxicity_scores_query_held_out_accuracy(spark, sample_dir):
    dataset_dir = str(Path(sample_dir).with_name("sf0.01"))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(dataset_dir, "labels")
    }
    scores = queries.toxicity_scores(spark, dataset_dir).collect()
    assert len(scores) == len(read_sample_table(dataset_dir, "documents"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1]
    )
