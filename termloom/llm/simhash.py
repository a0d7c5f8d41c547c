"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

The search is exact. Fingerprints are deduplicated first, oversized shards are split into trees of
bounded size, and each task reduces its matches to a spanning forest before emitting them.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import as_list, small_batches, make_text_udf
from termloom.llm.bk_trees import build_tree, search_tree
from termloom.llm.documents import with_doc_key, keep_representatives
from termloom.llm.line_dedup import match_to_originals
from termloom.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from termloom.plans.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import stage
from termloom.plans.sizes import shuffle_partitions

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_TARGET_SHARD_SIZE = 256
_TREE_KEY_COLUMNS = ["shard", "tree"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tree_size: int = 4096
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints (see :func:`compute_fingerprints`) differ in at most
    ``radius`` bits. ``component_id`` is the smallest ``doc_id`` in the connected component, and is
    null only if all of the component's ids are null.

    Null, empty and blank texts have fingerprint zero and are linked like any others. Duplicate rows
    each get a result, and texts are never truncated. Other columns are ignored regardless of their
    names, and empty input returns an empty result.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    groups = stage(_group_fingerprints(fingerprints, radius, tree_size))
    component_ids = groups.groupBy("group").agg(
        F.min("first").doc_id.alias("component_id")
    )
    labelled_groups = join_lookup(
        groups, LookupTable(component_ids, fits_broadcast=False), "group"
    )
    members = join_lookup(
        fingerprints, LookupTable(labelled_groups, fits_broadcast=False), "fingerprint"
    )
    return members.select("key.doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tree_size: int = 4096
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same id
    and text, the choice is arbitrary.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    representatives = (
        _group_fingerprints(fingerprints, radius, tree_size)
        .groupBy("group")
        .agg(F.min("first").alias("key"))
    )
    return keep_representatives(docs, fingerprints, representatives)


def deduplicate_by_original_groups(
    docs: DataFrame,
    originals: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tree_size: int = 4096,
) -> DataFrame:
    """Keep the first of the ``docs`` derived from each near-duplicate group in ``originals``.

    Line deduplication reduces a near duplicate to the lines that differ, so it can no longer be
    detected from its own text. All columns are preserved, and rows with no matching original (see
    :func:`match_to_originals`) are always kept.
    """
    fingerprints = _stage_fingerprints(originals, shingle_words)
    groups = LookupTable(
        stage(_group_fingerprints(fingerprints, radius, tree_size)),
        fits_broadcast=False,
    )
    original_groups = join_lookup(
        fingerprints.distinct(), groups, "fingerprint"
    ).withColumnRenamed("key", "origin")
    origin_lookup = LookupTable(
        match_to_originals(docs, originals), fits_broadcast=False
    )
    members = stage(
        join_lookup(original_groups, origin_lookup, "origin", skewed=False).select(
            "key", "group"
        )
    )
    representatives = members.groupBy("group").agg(
        F.min("key").alias("leader"), F.count("*").alias("n")
    )
    duplicates = join_lookup(
        members, checkpoint_lookup_table(representatives.filter("n > 1"), "n"), "group"
    )
    duplicates = duplicates.filter("key != leader").select("key")
    return join_lookup(
        with_doc_key(docs), duplicates, "key", "left_anti", skewed=False
    ).select("doc.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(key, fingerprint)`` for every row, with the SimHash as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words
    (or all words, if there are fewer) is joined with spaces and hashed using XXH64 with seed 42. A
    fingerprint bit is set if it is set in more than half of these hashes, counting duplicates.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession, lambda: partial(_compute_simhashes, shingle_words), "long"
    )
    return with_doc_key(docs).select(
        "key", simhash_udf("doc.text").alias("fingerprint")
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int = 4096
) -> DataFrame:
    """Return ``(node, parent)`` edges connecting fingerprints within Hamming distance ``radius``.

    Any two such ``fingerprint`` values share a shard (see :func:`build_shard_masks`). Each tree is
    probed locally with its own fingerprints. A shard larger than ``tree_size`` has several trees,
    which are also joined to the shard's other fingerprints, by broadcast if they are small enough.
    """
    trees = stage(_build_shard_trees(distinct_fingerprints, radius, tree_size))
    local_searches = trees.select("nodes", "edges", F.col("nodes").alias("probes"))
    tree_lookup = checkpoint_lookup_table(
        trees.filter("tree < trees - 1").select(*_TREE_KEY_COLUMNS, "nodes", "edges")
    )
    probes = trees.filter("tree > 0").selectExpr(
        "shard", "explode(sequence(0L, tree - 1)) AS tree", "nodes AS probes"
    )
    probes = probes.repartition(
        shuffle_partitions(distinct_fingerprints.sparkSession), *_TREE_KEY_COLUMNS
    )
    cross_tree_searches = join_lookup(
        probes, tree_lookup, _TREE_KEY_COLUMNS, skewed=False
    ).select(local_searches.columns)

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for arrays in zip(*map(as_list, batch.columns)):
                yield from search_tree(*arrays, radius)

    searches = local_searches.unionByName(cross_tree_searches)
    return searches.mapInArrow(
        lambda batches: contract_to_stars(search_trees(batches)), EDGE_SCHEMA
    )


def build_shard_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed masks such that fingerprints within ``radius`` bits match under at least one.

    If the bits are split into ``radius + k`` blocks, at least ``k`` blocks are identical (Manku et
    al., "Detecting Near-Duplicates for Web Crawling", 2007). ``k`` grows with the number of
    fingerprints to keep shards small. It does not affect which matches are found.
    """
    target_bits = math.log2(max(n_fingerprints / _TARGET_SHARD_SIZE, 1))
    blocks_per_mask = max(1, math.ceil(radius * target_bits / (_BITS - target_bits)))
    n_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(first_bit, _BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, blocks_per_mask)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    with small_batches(docs.sparkSession):
        return stage(compute_fingerprints(docs, shingle_words))


def _group_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest key (``first``) and its ``group``."""
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius, tree_size),
        "node",
        "parent",
    )
    joined = distinct_fingerprints.join(
        components, F.expr("fingerprint = node"), "left"
    )
    return joined.selectExpr(
        "fingerprint", "first", "coalesce(component, fingerprint) AS group"
    )


def _build_shard_trees(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return ``(shard, tree, trees, nodes, edges)`` for each of a shard's ``trees`` BK-trees."""
    n_fingerprints = distinct_fingerprints.count()
    masks = build_shard_masks(radius, n_fingerprints)
    shards_per_mask = n_fingerprints // _TARGET_SHARD_SIZE + 1
    with_masks = distinct_fingerprints.select(
        "fingerprint", F.posexplode(F.lit(masks)).alias("number", "mask")
    )
    bucket = F.pmod(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))),
        F.lit(shards_per_mask),
    )
    shard_id = bucket * len(masks) + F.col("number")
    members = with_masks.select("fingerprint", shard_id.alias("shard"))
    tree_counts = members.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("trees")
    )
    members = join_lookup(
        members,
        checkpoint_lookup_table(tree_counts.filter("trees > 1")),
        "shard",
        "left",
    )
    tree_id = F.pmod(F.xxhash64("fingerprint"), "trees").alias("tree")
    tree_members = members.fillna({"trees": 1}).groupBy("shard", tree_id, "trees")
    tree_members = tree_members.agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_columns = zip(*map(build_tree, as_list(batch["members"])))
            trees = batch.drop_columns("members")
            for name, arrays in zip(("nodes", "edges"), tree_columns):
                trees = trees.append_column(
                    name, pa.array(arrays, pa.list_(pa.int64()))
                )
            yield trees

    schema = "shard long, tree long, trees long, nodes array<long>, edges array<long>"
    return tree_members.mapInArrow(build_trees, schema)


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().cast(pa.binary())
    n_words = word_lists.value_lengths().to_numpy()
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    n_shingles = np.maximum(n_words - shingle_words + 1, 1) * has_words
    offsets = lengths_to_offsets(n_words)
    all_starts = concat_ranges(offsets[:-1], n_shingles)
    all_text_ids = lengths_to_parent_indices(n_shingles)

    bit_counts = np.zeros((len(texts), _BITS), np.int64)
    for batch_start in range(0, len(all_starts), _SHINGLE_BATCH_SIZE):
        starts, text_ids = (
            array[batch_start : batch_start + _SHINGLE_BATCH_SIZE]
            for array in (all_starts, all_text_ids)
        )
        word_indices = (starts + shift for shift in range(shingle_words))
        parts = (
            words.take(pa.array(indices, mask=indices >= offsets[text_ids + 1]))
            for indices in word_indices
        )
        shingles = as_list(
            pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        unique_text_ids, text_starts = np.unique(text_ids, return_index=True)
        # Pack four 16-bit counters into each uint64. They cannot overflow within one shingle batch.
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        counters = np.add.reduceat(bits.reshape(-1, _BITS).view(np.uint64), text_starts)
        bit_counts[unique_text_ids] += counters.view(np.uint16)
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, np.newaxis], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())
