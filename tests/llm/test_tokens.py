"""Tests for token counts and sequence packing, using whole-text tokenization as the reference."""

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termloom.llm import queries
from termloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    pack_ids,
)
from termloom.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncation_losses,
)
from termloom.llm.tokenizing import Encoder, default_tokenizer_path
from tests.llm.support import documents, generate_text, read_sample_table
from tests.support import to_multiset, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ\xa0J̌ é ́",
    "a<|endoftext|>b\x1c字",
    generate_text(1, 300_000),
]


def load_encoder(path=None):
    tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def get_sequence_lengths(segments):
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return sorted(lengths.values())


def make_token_ids_df(spark, lengths):
    rows = [
        (n, serialize_token_ids(range(1000 * n, 1000 * n + length)))
        for n, length in enumerate(lengths)
    ]
    return make_df(spark, rows, "doc_id long, ids binary")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_whole_text_tokenization(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("aB'sİ1 .\n\t\x0b\x85 ̈é", k=40)) for _ in range(300)
    ]
    encoder = Encoder(Path(path).read_text("utf-8"))
    reference_encode = load_encoder(path)
    for texts in (EDGE_CASE_TEXTS[1:], random_texts, ["the divider ` as a word"], [""]):
        assert list(encoder.ids(pa.array(texts))) == [
            serialize_token_ids(reference_encode(text)) for text in texts
        ]


def test_special_tokens_in_text_map_to_reserved_ids():
    texts = [
        "a <|endoftext|> b",
        "<|startoftext|>x<|endoftext|><|ENDOFTEXT|> <|endoftext",
    ]
    ids = list(
        Encoder(Path(default_tokenizer_path()).read_text("utf-8")).ids(pa.array(texts))
    )
    assert ids == [
        serialize_token_ids([320, 49407, 321]),
        serialize_token_ids(load_encoder()(texts[1])),
    ]


def test_length_profile_totals_quantiles_and_truncation_losses(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 40, n % 40) for n in range(94))]
    lengths = sorted(map(len, map(load_encoder(), texts)))
    docs_df = documents(spark, [(None, text) for text in texts])
    profile_df = length_profile(length_histogram(docs_df, default_tokenizer_path()))
    assert to_multiset(profile_df) == to_multiset(
        (
            length,
            lengths.count(length),
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            sum(n <= length for n in lengths) / 100,
            sum(min(n, length) for n in lengths),
            100,
            sum(lengths),
        )
        for length in set(lengths)
    )
    quantiles = {n / 100: lengths[max(n - 1, 0)] for n in (0, 7, 50, 99, 100)}
    assert dict(length_quantiles(profile_df, list(quantiles)).collect()) == quantiles
    for limit, truncated_docs, retained_tokens, dropped_tokens in truncation_losses(
        profile_df, [0, 17, 2048, 10**10]
    ).collect():
        assert (truncated_docs, retained_tokens) == (
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
        )
        assert retained_tokens + dropped_tokens == sum(lengths)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        length_profile(length_histogram(docs_df, default_tokenizer_path())).collect()
        == []
    )
    assert pack_documents(docs_df, default_tokenizer_path()).collect() == []


def test_packing_uses_best_fit_and_flushes_fullest_window_first(spark):
    no_split_config = PackingConfig(capacity=10, open_windows=2, max_padding=10)
    segments_df = pack_ids(
        make_token_ids_df(spark, [5, 7, 2, 6, 4, 5]).coalesce(1), no_split_config
    )
    sequences = defaultdict(list)
    for segment in sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        sequences[segment.sequence_id].append(segment.doc_id)
    assert list(sequences.values()) == [[1, 2], [3, 4], [0, 5]]


def reference_packing(lengths, capacity, max_open_windows, max_padding):
    """Pack documents using linear scans and return each sequence as a list of ``(doc_id, length)``."""
    windows, completed = [], []

    def remaining_capacity(window):
        return capacity - sum(length for _, length in window)

    def pack_document(doc_id, length, max_open_windows):
        while length:
            candidates = [
                window for window in windows if remaining_capacity(window) >= length
            ]
            if not candidates and (
                len(windows) < max_open_windows or length >= capacity
            ):
                window = []
            else:
                windows.remove(
                    window := min(candidates or windows, key=remaining_capacity)
                )
                if not candidates and remaining_capacity(window) <= max_padding:
                    completed.append(window)
                    continue
            window.append((doc_id, min(length, remaining_capacity(window))))
            length -= window[-1][1]
            (windows if remaining_capacity(window) else completed).append(window)

    for document in enumerate(lengths):
        pack_document(*document, max_open_windows)
    while len(windows) > 1:
        windows.remove(
            emptiest_window := max(reversed(windows), key=remaining_capacity)
        )
        n_remaining_windows = len(windows)
        for segment in emptiest_window:
            pack_document(*segment, n_remaining_windows)
    return completed + windows


@pytest.mark.parametrize("settings", [(40, 1, 0), (40, 5, 3), (64, 12, 64)])
def test_packing_matches_reference(spark, settings):
    lengths = Random(settings[1]).choices(range(0, 90), k=300)
    segments_df = pack_ids(
        make_token_ids_df(spark, lengths).coalesce(1), PackingConfig(*settings)
    )
    sequences = defaultdict(list)
    for segment in sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        sequences[segment.sequence_id].append((segment.doc_id, segment.length))
    assert list(sequences.values()) == reference_packing(lengths, *settings)


def test_merges_partial_sequences_across_partitions_without_losing_tokens(spark):
    lengths = Random(3).choices(range(0, 90), k=150)
    encoded_df = make_token_ids_df(spark, lengths)
    segments_df = pack_ids(
        encoded_df.repartition(12), PackingConfig(32, 3, max_padding=0, merge_fan_in=3)
    )
    *_, max_size = sizes = get_sequence_lengths(segments_df.collect())
    assert max_size == 32 and len(sizes) == math.ceil(sum(lengths) / 32)

    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(segments_df, 32, 0).collect()
    }
    restored = defaultdict(bytes)
    for segment in sorted(segments_df.collect(), key=lambda segment: segment.start):
        assert 4 * segment.start == len(restored[segment.doc_id])
        sequence_suffix = sequences[segment.sequence_id][4 * segment.offset :]
        restored[segment.doc_id] += sequence_suffix[: 4 * segment.length]
    assert restored == {doc_id: ids for doc_id, ids in encoded_df.collect() if ids}


@pytest.mark.parametrize(("length", "padded"), [(8, 8), (9, 32)])
def test_power_of_two_length_is_not_padded(spark, length, padded):
    sequence = assemble_sequences(
        pack_ids(make_token_ids_df(spark, [length]), PackingConfig(32)), 32, 7
    ).first()
    assert sequence.ids == serialize_token_ids(
        [*range(length), *[7] * (padded - length)]
    )


def test_packs_all_edge_case_documents(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a b"), (0, None)]
    encode = load_encoder()
    segments_df = pack_documents(documents(spark, rows), default_tokenizer_path())
    sizes = [(doc_id, len(encode(text)) + 1) for doc_id, text in rows]
    assert to_multiset(
        segments_df.filter("start = 0").select("doc_id", "doc_tokens")
    ) == to_multiset(sizes)
    assert sum(get_sequence_lengths(segments_df.collect())) == sum(
        size for _, size in sizes
    )


def test_packing_and_length_profile_queries_on_sample_documents(spark, sample_dir):
    encode = load_encoder()
    docs = read_sample_table(sample_dir, "documents")
    ids_by_doc = {doc["doc_id"]: [*encode(doc["text"]), 2] for doc in docs}
    segments = queries.packed_sequences(spark, sample_dir).collect()
    packed_counts = Counter()
    for doc_id, start, length, digest, doc_tokens, *_ in sorted(segments):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert digest == zlib.crc32(
            serialize_token_ids(ids_by_doc[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert all(4088 <= size <= 4096 for size in get_sequence_lengths(segments)[1:])
    profile_df = queries.token_length_profile(spark, sample_dir)
    assert dict(profile_df.select("length", "documents").collect()) == Counter(
        n - 1 for n in packed_counts.values()
    )
