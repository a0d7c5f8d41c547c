"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The SVM scores every window of words using the kernel in :mod:`~termloom.llm.string_kernel`,
approximated by the Nyström method. A sentence's score is the maximum over the windows that start
in it. The landmarks are words and stems indicative of toxic texts, their obfuscations, and the most
similar clean windows (hard negatives). Sentences and words are never truncated during scoring.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import make_text_udf, text_slices
from termloom.llm.letters import LetterSequences, read_letters
from termloom.llm.sampling import stratified_sample
from termloom.llm.string_kernel import MIN_FUZZY_LENGTH, SubsequenceKernel
from termloom.llm.toxic_stems import Stem, find_toxic_stems

_REFITS = 3
_NEGATIVES_PER_REFIT = 1000
_NEWTON_STEPS = 30
_HARD_NEGATIVE_MARGIN = -0.5
_CONFIDENT_MARGIN = 0.75

# Upweight clean windows: their label is certain, whereas a toxic label may be due to other words.
_CLEAN_WEIGHT = 4

# Wildcard for any letter in an obfuscation. It is not a letter, so it never matches input text.
_MASK_CHAR = "*"
_MIN_MASKED_LENGTH = 7
_OBFUSCATIONS_PER_KIND = 32


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of a fitted kernel SVM.

    A window's margin is ``bias`` plus the dot product of ``weights`` and its kernel values against
    ``landmarks``. ``calibration`` holds the logistic regression coefficients that convert a text's
    margins to a probability.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    calibration: np.ndarray | None = None


def fit_toxicity(
    examples: DataFrame,
    n_landmarks: int = 384,
    cost: float = 0.5,
    sample_bytes: int = 6 << 20,
    max_window_length: int = 32,
) -> ToxicityModel:
    """Train on ``(text, label)`` rows, using at most ``sample_bytes`` of distinct texts per label.

    A text may be a single sentence or a whole document. All windows of a text labelled 0 are
    negatives, and training iteratively adds those that the SVM misclassifies. For texts labelled 1,
    the positives are the words with toxic stems and their obfuscations. Only windows of up to
    ``max_window_length`` letters are used for training or as landmarks.

    Rows with any other label or a null text are ignored, and a text with both labels counts in both
    classes. If no toxic stems are found, for example on empty input, the model has no landmarks and
    gives every text the same score.
    """
    labelled = examples.select(F.col("label").cast("int"), "text").filter(
        "label IN (0, 1)"
    )
    return _fit(
        stratified_sample(labelled, sample_bytes), n_landmarks, cost, max_window_length
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full ``text`` of every row and return ``(doc_id, score, n_toxic_sentences)``.

    ``score`` is the probability of label 1. Matching is case-insensitive and also detects insults
    that have up to two inserted letters, are split by non-letters, or are concatenated with other
    words. Null texts are scored as empty strings. Duplicate rows each get a result, other columns
    are ignored, and empty input returns an empty result.
    """
    result_schema = "score double, n_toxic_sentences long"
    score_udf = make_text_udf(docs.sparkSession, lambda: _Scorer(model), result_schema)
    return docs.select("doc_id", score_udf("text").alias("it")).select("doc_id", "it.*")


def _fit(
    sample: pa.Table, n_landmarks: int, cost: float, max_length: int
) -> ToxicityModel:
    texts, is_toxic = sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
    model = ToxicityModel([], np.empty(0), -1.0)
    if stems := find_toxic_stems(texts, is_toxic, n_landmarks // 6, max_length):
        clean_batches = list(map(read_letters, text_slices(texts.filter(~is_toxic))))
        model = _train_with_hard_negatives(
            stems, clean_batches, n_landmarks, cost, max_length
        )

    # A decisive word alone makes a sentence toxic, so add each as a positive calibration example.
    decisive_words = [
        word for stem in stems if stem.decisive for word in stem.forms.elements()
    ]
    texts = pa.concat_arrays([texts, pa.array(decisive_words, texts.type)])
    is_toxic = np.append(is_toxic, np.ones(len(decisive_words), bool))
    scorer = _Scorer(model)
    features = np.vstack(
        [scorer.evidence(batch)[0] for batch in [texts[:0], *text_slices(texts)]]
    )
    return replace(model, calibration=_fit_logistic(features, is_toxic))


def _train_with_hard_negatives(
    stems: list[Stem],
    clean_batches: list[LetterSequences],
    n_landmarks: int,
    cost: float,
    max_length: int,
) -> ToxicityModel:
    """Fit the SVM, then iteratively refit it with clean windows near the decision boundary.

    A word with two mask characters in the middle shares few subsequences with any window other than
    the full word. Using it as a landmark lets the SVM weight the word separately from its fragments.
    """
    landmarks = []
    positives = Counter()
    negatives = Counter()
    for stem in stems:
        for form, n_texts in stem.forms.items():
            positives[form[:max_length]] += n_texts
        word = max(stem.forms, key=stem.forms.get)[:max_length]
        landmarks += [
            word,
            *(
                _insert_filler(term, [len(term) // 2] * 2)
                for term in (word, stem.letters)
            ),
        ]
        for variants in _generate_obfuscations(word) if stem.decisive else ():
            positives.update(dict.fromkeys(variants, positives[word] / len(variants)))
        if word == stem.letters and stem.decisive:
            negatives.update(_generate_fragments(word))

    landmarks = list(dict.fromkeys([*landmarks, *negatives]))[: n_landmarks * 3 // 4]
    # The empty window represents the many clean windows that have no similarity to any landmark.
    negatives[""] = positives.total()
    model = _fit_kernel_svm(landmarks, positives, negatives, cost)
    for refits_left in range(_REFITS, 0, -1):
        scorer = _Scorer(model)
        window_counts = sum(
            (scorer.suspicious_windows(batch, max_length) for batch in clean_batches),
            Counter(),
        )
        if not (
            new_negatives := [
                window
                for window, _ in window_counts.most_common()
                if window not in negatives
            ]
        ):
            break
        negatives.update(
            {
                window: _CLEAN_WEIGHT * window_counts[window]
                for window in new_negatives[:_NEGATIVES_PER_REFIT]
            }
        )
        landmarks = (
            landmarks + new_negatives[: (n_landmarks - len(landmarks)) // refits_left]
        )
        model = _fit_kernel_svm(landmarks, positives, negatives, cost)
    return model


def _generate_obfuscations(word: str) -> list[list[str]]:
    """Return obfuscated variants of ``word``, grouped by kind, to augment the positive examples."""
    inner_positions = range(1, len(word))
    variants_by_kind = [[_insert_filler(word, [i], " ") for i in inner_positions]]
    if len(word) >= MIN_FUZZY_LENGTH:
        for n_insertions in (1, 2):
            position_combinations = combinations_with_replacement(
                range(len(word) + 1), n_insertions
            )
            variants_by_kind.append(
                [_insert_filler(word, positions) for positions in position_combinations]
            )
    if len(word) >= _MIN_MASKED_LENGTH:
        variants_by_kind.append(
            [f"{word[:i]} {word[i + 1 :]}" for i in inner_positions[:-1]]
        )
    return [
        variants[:: len(variants) // _OBFUSCATIONS_PER_KIND + 1]
        for variants in variants_by_kind
        if variants
    ]


def _generate_fragments(word: str) -> list[str]:
    """Return negatives: a short word's one-letter deletions, or a long word's prefixes/suffixes."""
    if len(word) < _MIN_MASKED_LENGTH:
        return [
            word[:i] + word[i + 1 :]
            for i in range(len(word))
            if len(word) > MIN_FUZZY_LENGTH
        ]
    return [
        fragment
        for n in range(MIN_FUZZY_LENGTH, len(word) - 2)
        for fragment in (word[:n], word[-n:])
    ]


def _insert_filler(
    word: str, positions: Sequence[int], filler: str = _MASK_CHAR
) -> str:
    return filler.join(
        word[start:end] for start, end in pairwise([0, *positions, len(word)])
    )


def _fit_kernel_svm(
    landmarks: list[str], positives: Counter[str], negatives: Counter[str], cost: float
) -> ToxicityModel:
    kernel = SubsequenceKernel(landmarks)
    projection = kernel.nystrom_map()
    features = kernel.matrix([*positives, *negatives]) @ projection
    labels = np.repeat([1, -1], [len(positives), len(negatives)])
    sample_weights = cost * np.array([*positives.values(), *negatives.values()])
    weights, bias = _fit_svm(features, labels, sample_weights)
    return ToxicityModel(landmarks, projection @ weights, bias)


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a squared-hinge SVM using Newton's method and return its weights and bias."""
    features = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.ones(features.shape[1] - 1), 1e-6) / 2

    def objective(params: np.ndarray) -> float:
        return (
            penalty @ params**2
            + sample_weights @ np.maximum(1 - labels * (features @ params), 0) ** 2
        )

    params = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        violates_margin = labels * (features @ params) < 1
        weighted_features = (
            features[violates_margin].T * sample_weights[violates_margin]
        )
        hessian = weighted_features @ features[violates_margin] + np.diag(penalty)
        step = (
            np.linalg.solve(hessian, weighted_features @ labels[violates_margin])
            - params
        )
        if np.abs(step).max() < 1e-6:
            break
        params = min(
            (params + step / 2**n_halvings for n_halvings in range(12)), key=objective
        )
    return params[:-1], float(params[-1])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression using Newton's method, with a prior towards the clean class."""
    prior = -np.eye(features.shape[1])[0]
    params = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ params)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(params))
        params = params - np.linalg.solve(
            hessian, (probabilities - labels) @ features + params - prior
        )
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self._model = model
        self._expansion = SubsequenceKernel(model.landmarks).expansion(model.weights)

    def __call__(self, texts: pa.Array) -> pa.Array:
        features, n_toxic = self.evidence(texts)
        score = _sigmoid(features @ self._model.calibration)
        return pa.record_batch(
            {"score": score, "n_toxic_sentences": n_toxic}
        ).to_struct_array()

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the calibration features and the number of toxic sentences for each text."""
        letters = read_letters(texts)
        first_word, _, kernel_sums = self._expansion(letters)
        margins = kernel_sums + self._model.bias
        max_scores = np.zeros(len(texts))
        is_candidate = margins > _HARD_NEGATIVE_MARGIN
        first_word = first_word[is_candidate]
        margins = margins[is_candidate]
        sentence_starts = np.flatnonzero(
            np.diff(letters.sentences[first_word], prepend=-1)
        )
        sentence_margins = np.maximum.reduceat(margins, sentence_starts)
        text_ids = letters.texts[first_word[sentence_starts]]
        sentence_scores = np.interp(
            sentence_margins, [_HARD_NEGATIVE_MARGIN, _CONFIDENT_MARGIN], [0, 1]
        )
        np.maximum.at(max_scores, text_ids, sentence_scores)
        squared_score_sums = np.bincount(text_ids, sentence_scores**2, len(texts))
        n_toxic = np.bincount(text_ids[sentence_margins > 0], minlength=len(texts))
        return (
            np.column_stack(
                [np.ones(len(texts)), max_scores**2, np.log1p(squared_score_sums)]
            ),
            n_toxic,
        )

    def suspicious_windows(
        self, letters: LetterSequences, max_length: int
    ) -> Counter[str]:
        """Return the document frequency of each window scoring above the hard-negative margin."""
        first_word, last_word, kernel_sums = self._expansion(letters)
        is_candidate = kernel_sums + self._model.bias > _HARD_NEGATIVE_MARGIN
        is_candidate &= (
            letters.offsets[last_word + 1] - letters.offsets[first_word] <= max_length
        )
        window_text_pairs = {
            (letters.words(first, last), letters.texts[first])
            for first, last in zip(first_word[is_candidate], last_word[is_candidate])
        }
        return Counter(window for window, _ in sorted(window_text_pairs))
