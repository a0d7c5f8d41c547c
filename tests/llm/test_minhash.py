import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import pivot_stars, queries
from termloom.llm.circulant import (
    CirculantMinHash,
    MinHashConfig,
    band_buckets,
    shingle_sets,
)
from termloom.llm.minhash import find_minhash_clusters, drop_minhash_duplicates
from tests.llm.support import documents, generate_text
from tests.support import assert_same_table, to_multiset, make_df, run_sql


def reference_shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowered)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_connected_components(sets, threshold_percent):
    labels = {node: node for node in sets}
    for (node_a, a), (node_b, b) in combinations(sets.items(), 2):
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b):
            low, high = sorted([labels[node_a], labels[node_b]])
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_duplicate_clusters(rows, config):
    sets = {
        doc_id: reference_shingles(text, config.shingle_words) for doc_id, text in rows
    }
    labels = reference_connected_components(sets, config.percent)
    return to_multiset(
        (doc_id, len(sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = generate_text(
            rng.random(), rng.randint(0, 2)
        ).split()
    return " ".join(words)


@given(
    st.lists(st.text("aAbÉé \t\x0b\x1c\xa0"), min_size=1, max_size=4), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), width)]
    unhashed = [reference_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(length=40, slot_bits=11)
    assert sorted(minhash.scatter) == sorted(minhash.shifted) == list(range(2048))
    for size in (1, 30, 700):
        shingles = np.random.default_rng(size).integers(-(2**62), 2**62, size)
        slots = [minhash.scatter[shingle % 2048] for shingle in shingles]
        expected = [min(np.roll(minhash.shifted, -k)[slots]) for k in range(40)]
        assert minhash.signature(shingles).tolist() == expected


def test_band_collision_rate_matches_expected_probability():
    config = MinHashConfig(percent=85)
    minhash = CirculantMinHash(config.bands * config.band_rows)
    collision_rates = []
    for union in np.random.default_rng(0).integers(-(2**62), 2**62, (2000, 200)):
        signatures = np.stack(
            [minhash.signature(union[15:]), minhash.signature(union[:-15])]
        )
        collision_rates.append(
            np.equal(*band_buckets(signatures, config.band_rows)).mean()
        )
    assert min(collision_rates) > 0
    assert np.mean(collision_rates) == pytest.approx(0.85**config.band_rows, rel=0.02)


@pytest.mark.parametrize(
    ("plan", "rule", "tile_size"),
    [("spark", MinHashConfig(5, 85), 1024), ("no_broadcasts", MinHashConfig(3, 80), 8)],
)
def test_matches_brute_force_on_variants_edit_chains_and_shared_passages(
    spark, request, plan, rule, tile_size
):
    request.getfixturevalue(plan)
    rng = Random(tile_size)
    passage = generate_text(0, 70)
    texts = [
        apply_random_edits(rng, generate_text(1, 100), rng.randint(1, 4))
        for _ in range(150)
    ]
    texts += [
        f"{passage} {generate_text(n % 40, rng.randint(3, 60))}" for n in range(100)
    ]
    for _ in range(150):
        texts.append(
            apply_random_edits(rng, rng.choice(texts[-20:]), rng.randint(0, 2))
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert to_multiset(
        find_minhash_clusters(documents(spark, rows), rule, tile_size)
    ) == reference_duplicate_clusters(rows, rule)


def test_links_similar_star_members_regardless_of_pivot_similarity(spark):
    rng, pivot = Random(3), set(range(40))
    sets = {0: pivot}
    for node in range(1, 200):
        base_set = sets[rng.randrange(node)] if node % 2 else pivot
        sets[node] = base_set ^ set(rng.sample(range(70), rng.randint(3, 14)))
    rows = [
        (node, 0, len(shingles), list(shingles - pivot), list(pivot - shingles))
        for node, shingles in sets.items()
    ]
    stars_df = make_df(spark, rows[1:], pivot_stars.STAR_SCHEMA)
    actual = dict(
        pivot_stars.star_components(
            stars_df, MinHashConfig(), tile_size=16
        ).rows.collect()
    )
    assert {
        node: actual.get(node, node) for node in sets
    } == reference_connected_components(sets, 80)


def test_skips_pairwise_comparisons_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(
        pivot_stars, "_tiles", lambda *_: pytest.fail("members were compared")
    )
    original = generate_text(-1, 200)
    passage = generate_text(-2, 100)
    near_duplicate_rows = [
        (0, original),
        *((n, f"{original} {n}") for n in range(1, 1500)),
    ]
    shared_passage_rows = [
        (n, f"{passage} {generate_text(n, 40)}") for n in range(1500, 3000)
    ]
    result_df = find_minhash_clusters(
        documents(spark, near_duplicate_rows + shared_passage_rows)
    ).select("doc_id", "component_id")
    assert dict(result_df.collect()) == {n: 0 if n < 1500 else n for n in range(3000)}


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 200_000)
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:84]).upper()),
        (3, " ".join(words[21:])),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, " \t"),
        (7, "a b"),
        (7, "a b"),
        (None, "A  b"),
        (8, "a b c"),
    ]
    rows += [(9, long_text), (10, f"{long_text} more"), (None, "alone")]
    expected = [
        (1, 100, 1),
        (2, 80, 1),
        (3, 79, 3),
        (4, 0, 4),
        (5, 0, 5),
        (6, 0, 6),
        (7, 1, 7),
    ]
    expected += [(7, 1, 7), (None, 1, 7), (8, 1, 8), (9, 199_996, 9), (10, 199_997, 9)]
    expected += [(None, 1, None)]
    docs_df = documents(spark, rows)
    assert to_multiset(find_minhash_clusters(docs_df)) == to_multiset(
        (*row, row[0] == row[2]) for row in expected
    )
    deduplicated_df = drop_minhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([1, 3, 4, 5, 6, 7, 8, 9, None])
    )


def test_handles_empty_input_and_validates_threshold(spark):
    assert find_minhash_clusters(documents(spark, [])).collect() == []
    assert MinHashConfig(percent=100).bands == 1
    with pytest.raises(ValueError):
        MinHashConfig(percent=0)


def test_query_matches_sql(spark, sample_dir):
    actual = queries.minhash_groups(spark, sample_dir).toArrow()
    assert not all(actual["kept"].to_pylist())
    assert_same_table(actual, run_sql(sample_dir, queries.MINHASH_GROUPS_SQL))
