"""Language identification using error-correcting output codes.

Each language has a codeword of +1/-1 values. Each bit splits the languages into two groups and has
a binary naive Bayes classifier over hashed character n-grams. A text is assigned the language whose
codeword is nearest to the classifier margins under loss-weighted decoding (Escalera, Pujol and
Radeva, 2008), which tolerates a few misclassified bits.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.errors import ModelTooLargeError
from termloom.llm.batches import (
    WordCache,
    code_points,
    extend_hashes,
    extract_letters,
    small_batches,
    split_words,
    make_text_udf,
    text_slices,
    chunk_words,
)
from termloom.llm.ragged import reduce_lists
from termloom.llm.sampling import stratified_sample
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import checkpoint_with_metrics

UNDETERMINED = "und"

_LONGEST_GRAM = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_LABELS_AT_ONCE = 32
_SMOOTHING = 0.01
_PRIOR_GRAMS = 8
_LARGEST_MARGIN = 3.0
_SHARPNESS = 4
_PREDICTION = "lang_pred string, score double, runner_up string, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with ``codes`` (languages x bits) and ``weights`` (bits x n-gram buckets).

    ``trust`` holds each bit's decoding weight in the distance to each codeword. Model size depends
    only on the number of languages: 7 MB for four, 100 MB for a thousand.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_language_model(
    examples: DataFrame, calibration_bytes: int = 2 << 20, max_languages: int = 512
) -> LanguageModel:
    """Fit a model on the rows of ``examples`` that have a ``lang`` and a ``text`` with letters.

    The classifiers are trained on the n-gram counts of all such texts. Their scale and per-language
    accuracy are calibrated on a sample of at most ``calibration_bytes``.

    Fitting uses up to 7 MB per language in the submitting process, so more than ``max_languages``
    labels (e.g. from a free-text column) raise ``ModelTooLargeError`` before anything is collected.
    """
    examples = examples.select(
        F.col("lang").cast("string").alias("label"), "text"
    ).dropna()
    ngram_counts = examples.mapInArrow(
        _count_ngrams, "label string, bucket int, n long"
    )
    totals = ngram_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    profiles = totals.groupBy("label").agg(
        F.collect_list(F.struct("bucket", "n")).alias("grams")
    )
    with small_batches(examples.sparkSession):
        profiles, metrics = checkpoint_with_metrics(profiles, labels=F.count("*"))
    if metrics["labels"] > max_languages:
        raise ModelTooLargeError(
            f"{metrics['labels']} language labels exceed max_languages"
        )
    profiles = (
        profiles.select("label", "grams.bucket", "grams.n").toArrow().sort_by("label")
    )

    counts = np.zeros((len(profiles), _BUCKETS), np.float32)
    for row, buckets, n in zip(counts, profiles["bucket"], profiles["n"]):
        row[buckets.values.to_numpy()] = n.values.to_numpy()
    codes = generate_codewords(len(profiles))
    decoding_weights = np.ones(codes.shape) / max(codes.shape[1], 1)
    model = LanguageModel(
        profiles["label"].to_pylist(),
        codes,
        _bit_weights(counts, codes),
        decoding_weights,
    )
    if len(profiles) < 2:
        return model
    return _calibrate(
        model, stratified_sample(examples, calibration_bytes // len(profiles))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.05
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, runner_up, ambiguous)`` for each row's full ``text``.

    ``score`` is the confidence, from 0 to 1. A text is ``ambiguous`` if the relative difference
    between the distances to its two nearest codewords is below ``min_lead``, e.g. for an even mix of
    two languages. Ties go to the language that sorts first. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Duplicate rows each get a
    result, other columns are ignored, and an empty table gives an empty result.
    """
    prediction = _prediction_column(docs, model, min_lead)
    return docs.select("doc_id", prediction.alias("it")).select("doc_id", "it.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.05
) -> DataFrame:
    """Drop rows of ``docs`` whose language is ``und`` or ambiguous, preserving all columns.

    A model with no languages cannot classify anything, so it keeps every text that has letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(docs, model, min_lead)
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    predictions = docs.select(digest, prediction.alias("it"))
    unidentified = (
        predictions.filter("NOT (it.score > 0 AND NOT it.ambiguous)")
        .select("digest")
        .distinct()
    )
    # Evaluate eagerly: a job that the caller triggers later would run with large batches.
    with small_batches(docs.sparkSession):
        rejected = checkpoint_lookup_table(unidentified)
    rows = docs.select(digest, F.struct("*").alias("doc"))
    return join_lookup(rows, rejected, "digest", "left_anti").select("doc.*")


def generate_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive for small n, else 10 log2(n) random splits.

    Among several random codes, select the one that maximises the minimum distance between rows
    (Allwein, Schapire and Singer, 2000).
    """
    if n_languages < 2:
        return np.zeros((n_languages, 0), int)
    n_bits = math.ceil(10 * math.log2(n_languages))
    if 2 ** (n_languages - 1) - 1 <= n_bits:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return (splits >> np.arange(n_languages)[:, np.newaxis] & 1) * 2 - 1
    balanced_splits = np.tile(np.arange(n_languages)[:, np.newaxis] % 2 * 2 - 1, n_bits)
    candidates = (
        np.random.default_rng(seed).permuted(balanced_splits, axis=0)
        for seed in range(64)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def decoding_losses(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Return exponential losses (texts x languages), with bits weighted by ``model.trust``."""
    margins = margins.clip(-_LARGEST_MARGIN, _LARGEST_MARGIN)
    positive, negative = (model.trust * (model.codes == sign) for sign in (1, -1))
    return np.exp(-margins) @ positive.T + np.exp(margins) @ negative.T


def _prediction_column(
    docs: DataFrame, model: LanguageModel, min_lead: float
) -> Column:
    predict = make_text_udf(
        docs.sparkSession, lambda: _Decoder(model, min_lead), _PREDICTION
    )
    # Prevent the optimiser from evaluating the UDF once per referenced field.
    return predict.asNondeterministic()("text")


def _hash_ngrams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and source word indices of letter n-grams, in bounded chunks."""
    runs, run_to_word = extract_letters(words)
    for chunk in chunk_words(runs):
        chars, char_to_run = code_points(runs[chunk])
        hashes = np.zeros(len(chars) + 1, np.uint64)
        buckets = []
        run_indices = []
        for offset in range(_LONGEST_GRAM):
            hashes = extend_hashes(hashes[:-1], chars[offset:])
            is_valid = (
                char_to_run[: len(hashes)] == char_to_run[offset:]
                if offset
                else chars != ord(" ")
            )
            buckets.append(
                (hashes[is_valid] >> np.uint64(64 - _BUCKET_BITS)).astype(np.intp)
            )
            run_indices.append(char_to_run[offset:][is_valid])
        yield np.concatenate(buckets), run_to_word[chunk][np.concatenate(run_indices)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's n-gram counts per label, flushing early if too many labels are buffered."""
    counts_by_label = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))

    def flush_label() -> pa.RecordBatch:
        label, counts = counts_by_label.popitem()
        nonzero = np.flatnonzero(counts).astype(np.int32)
        columns = {
            "label": pa.repeat(label, len(nonzero)),
            "bucket": nonzero,
            "n": counts[nonzero],
        }
        return pa.record_batch(columns)

    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            for texts in text_slices(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                words = split_words(texts)
                word_counts = np.bincount(words.codes)
                for buckets, word_indices in _hash_ngrams(words.distinct):
                    np.add.at(
                        counts_by_label[label], buckets, word_counts[word_indices]
                    )
            if len(counts_by_label) > _LABELS_AT_ONCE:
                yield flush_label()
    while counts_by_label:
        yield flush_label()


def _bit_weights(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Compute the positive-to-negative log-likelihood ratio for each bit and n-gram.

    Each class uses the maximum likelihood among its languages, so that no language's signal is
    diluted by the others in its class. Unseen n-grams have zero weight.
    """
    weights = np.zeros((codes.shape[1], _BUCKETS), np.float32)
    if len(weights):
        totals = counts.sum(axis=1, keepdims=True)
        frequencies = counts / totals
        log_likelihoods = np.log(
            frequencies + _SMOOTHING * frequencies.mean(axis=0) + 1 / totals.mean()
        )
        for row, signs in zip(weights, codes.T):
            row[:] = log_likelihoods[signs > 0].max(axis=0) - log_likelihoods[
                signs < 0
            ].max(axis=0)
    return weights


def _calibrate(model: LanguageModel, sample: pa.Table) -> LanguageModel:
    """Return ``model`` with margins scaled to about one and each bit weighted by its accuracy."""
    sample = sample.filter(pc.is_in(sample["label"], pa.array(model.languages)))
    language_indices = pc.index_in(
        sample["label"], pa.array(model.languages)
    ).to_numpy()
    margins = _Decoder(model).margins(sample["text"].combine_chunks())
    if not margins.any():
        return model
    n_correct = np.ones(model.codes.shape)
    np.add.at(n_correct, language_indices, margins * model.codes[language_indices] > 0)
    weights = model.weights / np.float32(np.abs(margins).mean())
    return replace(
        model, weights=weights, trust=n_correct / n_correct.sum(axis=1, keepdims=True)
    )


class _Decoder:
    def __init__(self, model: LanguageModel, min_lead: float = 0.0):
        self._model = model
        self._min_lead = min_lead
        self._memo = WordCache(self._word_sums)

    def __call__(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self._model.languages, None, None], pa.string())
        is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_identifiable &= bool(self._model.languages)
        # Pad with two high-loss sentinel languages in case there is no best or second-best match.
        losses = decoding_losses(self._model, self.margins(texts)) + 1e-9
        losses = np.pad(losses, [(0, 0), (0, 2)], constant_values=1e9)
        order = np.argsort(losses, axis=1, kind="stable")
        loss_ratios = losses.min(axis=1, keepdims=True) / np.take_along_axis(
            losses, order, axis=1
        )
        best, runner_up = (
            labels.take(pa.array(order[:, rank], mask=~is_identifiable))
            for rank in (0, 1)
        )
        fields = {
            "lang_pred": best.fill_null(UNDETERMINED),
            "score": is_identifiable / (loss_ratios**_SHARPNESS).sum(axis=1),
            "runner_up": runner_up,
            "ambiguous": is_identifiable
            & (loss_ratios[:, 1] * (1 + self._min_lead) > 1),
        }
        return pa.record_batch(fields).to_struct_array()

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return mean n-gram weights (texts x bits), shrunk towards 0 for texts with few n-grams."""
        words = split_words(texts)
        word_sums = np.frombuffer(b"".join(self._memo(words.distinct)), np.float32)
        columns = word_sums.reshape(-1, len(self._model.weights) + 1).T.astype(
            float, order="C"
        )
        sums = [
            reduce_lists(np.add, column[words.codes], words.offsets)
            for column in columns
        ]
        sums = np.stack(sums, axis=1)
        return sums[:, 1:] / (sums[:, :1] + _PRIOR_GRAMS)

    def _word_sums(self, words: list[str]) -> list[bytes]:
        """Return each word's n-gram count followed by its per-bit weight sums, packed as bytes."""
        sums = np.zeros((len(self._model.weights) + 1, len(words)), np.float32)
        for buckets, word_indices in _hash_ngrams(words):
            sums[0] += np.bincount(word_indices, minlength=len(words))
            for row, weights in zip(sums[1:], self._model.weights):
                row += np.bincount(word_indices, weights[buckets], len(words))
        return list(map(np.ndarray.tobytes, np.ascontiguousarray(sums.T)))
