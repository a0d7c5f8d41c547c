import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import bk_trees, queries
from termloom.llm.simhash import (
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    build_shard_masks,
    without_near_duplicates,
)
from tests.llm.support import documents, generate_text, read_sample_table
from tests.support import to_multiset, make_df

ALL_BITS = 2**64 - 1


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def partition(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_duplicate_pairs(fingerprints, radius=3):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
    ]


@given(st.sets(st.integers(-300, 300), min_size=1), st.integers(0, 4))
def test_bk_tree_radius_search_matches_brute_force(values, radius):
    fingerprints = np.array(sorted(values))
    batches = bk_trees.search_tree(
        *bk_trees.build_tree(fingerprints), fingerprints, radius
    )
    expected = find_near_duplicate_pairs({value: value for value in values}, radius)
    pairs = to_multiset(pair for batch in batches for pair in batch.T.tolist())
    assert pairs == to_multiset([*expected, *(pair[::-1] for pair in expected)])


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 4096)
    tree = bk_trees.build_tree(fingerprints)
    visit_counts = []
    hamming = bk_trees.hamming
    monkeypatch.setattr(
        bk_trees, "hamming", lambda a, b: visit_counts.append(len(a)) or hamming(a, b)
    )
    list(bk_trees.search_tree(*tree, fingerprints[:100], 3))
    assert sum(visit_counts) < 0.25 * 100 * 4096


@pytest.mark.parametrize("n_fingerprints", [0, 10**5, 10**9, 10**12])
def test_near_duplicate_fingerprints_share_a_shard_at_any_scale(n_fingerprints):
    masks = build_shard_masks(3, n_fingerprints)
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize("plan", ["spark", "no_broadcasts"])
def test_skewed_shards_preserve_connected_components(spark, request, plan):
    request.getfixturevalue(plan)
    rng, fingerprints = Random(2), {0, -1}
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 5)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius=3, tree_size=16).collect()
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_near_duplicate_pairs({x: x for x in fingerprints})
    )


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one  TWO",
        "ÄÖ a\xa0b\x1cc\r\nd\fe",
        generate_text(1, 70_000),
    ]
    actual = find_near_duplicate_groups(
        documents(spark, enumerate(texts), partitions=1)
    ).collect()
    assert {row.doc_id: row.fingerprint & ALL_BITS for row in actual} == dict(
        enumerate(map(plain_fingerprint, texts))
    )
    assert sorted(row.component_id for row in actual) == [0, 0, 0, 3, 4, 5, 6]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(2, 3000)
    other_text = generate_text(3, 50)
    unique_text = generate_text(4, 50)
    rows = [
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (None, text),
        (None, other_text),
        (None, other_text),
    ]
    docs_df = documents(
        spark, [*rows, (7, unique_text), *((n, text.upper()) for n in range(20, 80))]
    )
    deduplicated_df = without_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(7, text), (None, other_text), (7, unique_text)]
    )
    assert without_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    groups = partition(fingerprints, find_near_duplicate_pairs(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    ]
    assert to_multiset(queries.simhash_groups(spark, sample_dir)) == to_multiset(
        expected
    )
