"""Exact Jaccard connected components of candidate sets that were each compared with a pivot.

A star is a pivot and its candidate members. Each member is stored as a diff against the pivot: its
``extra`` shingles and the pivot shingles it is ``missing``. This determines its edges to the pivot
and to other members, since two members differ exactly where their diffs do.

A star may be huge: many near-duplicates, or unrelated texts that share one passage. Three exact
filters therefore prune nearly all pairs before any members are compared:

* only edges between different components affect the result;
* matching members share one of their rarest shingles (the prefix filter of Chaudhuri et al., 2006),
  which splits a star into candidate groups (``circle``) and excludes most members altogether;
* the number of shingles a member shares with other components bounds the size of its matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.circulant import MinHashConfig
from termloom.llm.ragged import lengths_to_parent_indices
from termloom.plans.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import number_rows
from termloom.plans.scratch import stage
from termloom.plans.sizes import shuffle_partitions

STAR_SCHEMA = "node long, pivot long, size long, extra array<long>, missing array<long>"

# Fixed overhead of a member in a tile, in shingles, added to the size of its diff.
_MEMBER_LOAD = 256
_COLUMNS_AT_ONCE = 2048
_OWN_TILES_FROM = 1 / 8


def star_components(
    stars: DataFrame, rule: MinHashConfig, tile_size: int
) -> LookupTable:
    """Return ``(node, component)`` for nodes that ``rule`` links to a pivot or another member."""
    stars = stars.withColumn("shared", F.expr("size - size(extra)"))
    pivot_edges = stars.filter(
        rule.links(F.col("shared"), F.expr("size + shared + size(missing)"))
    )
    pivot_components = checkpoint_lookup_table(
        _components(pivot_edges.select("node", "pivot"))
    )

    members = join_lookup(stars, pivot_components, "node", "left", skewed=False)
    members = members.withColumn("component", F.coalesce("component", "node"))
    candidates = stage(_contenders(members, rule.percent))
    if candidates.isEmpty():
        return pivot_components
    member_edges = _tile_links(_tiles(candidates, tile_size), rule)
    return checkpoint_lookup_table(
        _components(member_edges.union(pivot_components.rows))
    )


def _components(edges: DataFrame) -> DataFrame:
    """Find connected components, contracting edges per partition first to avoid pivot skew."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(np.stack(batch.columns) for batch in batches)

    return connected_components(
        edges.mapInArrow(contract_partition, EDGE_SCHEMA), "node", "parent"
    )


def _find_multi_component_keys(rows: DataFrame, key: str) -> LookupTable:
    """Return ``(key, count)`` for the keys that occur in more than one component."""
    spans_components = F.min("component") != F.max("component")
    counts = rows.groupBy(key).agg(
        F.count("*").alias("count"), spans_components.alias("mixed")
    )
    return checkpoint_lookup_table(counts.filter("mixed").drop("mixed"), "count")


def _contenders(members: DataFrame, percent: int) -> DataFrame:
    """Return the members that may have an edge to another component of their star.

    A match has a size of at most ``reach`` and shares a ``prefix`` token. The tokens are the extra
    shingles, rarest first, followed by one token that represents all of the pivot's shingles.
    """
    members = join_lookup(
        members, _find_multi_component_keys(members, "pivot"), "pivot", "left_semi"
    )
    extras = members.select(
        "node", "pivot", "component", F.explode("extra").alias("token")
    )
    extras = extras.withColumn("token", F.xxhash64("pivot", "token"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token"))).token.alias(
        "tokens"
    )
    tokens = join_lookup(extras, _find_multi_component_keys(extras, "token"), "token")
    tokens = LookupTable(
        tokens.groupBy("node", "pivot").agg(rarest_first), fits_broadcast=False
    )
    members = join_lookup(members, tokens, ["node", "pivot"], "left", skewed=False)
    members = members.withColumn("tokens", F.coalesce("tokens", F.array()))
    overlap_slack = f"shared + size(tokens) - (size * {percent} + 99) DIV 100"
    return members.filter(f"{overlap_slack} >= 0").selectExpr(
        "xxhash64('seat', node, pivot) AS seat",
        "pivot",
        "component",
        "size",
        "concat(extra, missing) AS differences",
        f"(shared + size(tokens)) * {100 + percent} DIV {percent} - size AS reach",
        f"slice(array_append(tokens, xxhash64(pivot)), 1, int({overlap_slack}) + 1) AS prefix",
    )


def _tiles(candidates: DataFrame, tile_size: int) -> LookupTable:
    """Split each candidate group into size-bounded tiles of ``members``, with stats in ``head``.

    Members are sorted by size and large components get dedicated tiles, so that most tile pairs
    can be pruned using their stats alone.
    """
    prefix_tokens = candidates.select("seat", F.explode("prefix").alias("token"))
    candidate_groups = _components(prefix_tokens).toDF("seat", "circle")
    hot_keys = candidates.groupBy("pivot", "component").count()
    hot_keys = hot_keys.filter(F.col("count") > tile_size * _OWN_TILES_FROM)
    hot_keys = checkpoint_lookup_table(
        hot_keys.withColumn("crowd", F.col("component")), "count"
    )
    members = join_lookup(
        candidates.drop("prefix"), candidate_groups, "seat", skewed=False
    )
    members = join_lookup(members, hot_keys, ["pivot", "component"], "left")
    members = members.withColumn("load", F.size("differences") + _MEMBER_LOAD)

    group_keys = ["pivot", "circle", "crowd"]
    numbered = number_rows(
        members, [*group_keys, "size", "reach"], "place", {"loaded": "load"}
    )
    tile_stats = F.struct(
        F.min("size").alias("smallest"),
        F.max("reach").alias("reach"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    tiles = numbered.groupBy(
        *group_keys, F.expr(f"loaded DIV {tile_size * _MEMBER_LOAD}")
    ).agg(
        F.min("place").alias("tile"),
        tile_stats.alias("head"),
        F.collect_list(F.struct("component", "size", "differences")).alias("members"),
    )
    return checkpoint_lookup_table(
        tiles.select("pivot", "circle", "tile", "head", "members")
    )


def _tile_links(tiles: LookupTable, rule: MinHashConfig) -> DataFrame:
    """Return ``(node, parent)`` edges between components, contracted to a forest by each task."""
    left, right = (
        tiles.rows.selectExpr(
            "pivot", "circle", f"tile AS {side}_tile", f"head AS {side}"
        )
        for side in "ab"
    )
    pairs = join_lookup(left, right, ["pivot", "circle"]).filter(
        "a_tile <= b_tile AND a.smallest <= b.reach AND b.smallest <= a.reach"
        " AND least(a.low, b.low) < greatest(a.high, b.high)"
    )
    # Fix the partition count: coalescing by input size would ignore the cost of the comparisons.
    num_partitions = shuffle_partitions(pairs.sparkSession)
    pairs = pairs.select("a_tile", "b_tile").repartition(
        num_partitions, "a_tile", "b_tile"
    )
    tile_members = LookupTable(
        tiles.rows.select("tile", "members"), tiles.fits_broadcast
    )
    for side in "ab":
        key = f"{side}_tile"
        pairs = join_lookup(
            pairs, tile_members.renamed(tile=key, members=side), key, skewed=False
        )
    return pairs.mapInArrow(partial(_link_tiles, rule), EDGE_SCHEMA)


def _link_tiles(
    rule: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_pairs = (pair for batch in batches for pair in zip(batch["a"], batch["b"]))
    edge_batches = (
        _links_between(left.values, right.values, rule) for left, right in tile_pairs
    )
    return contract_to_stars(edges for edges in edge_batches if edges.size)


def _links_between(
    tile: pa.StructArray, other: pa.StructArray, rule: MinHashConfig
) -> np.ndarray:
    def get_field_pair(field: str) -> list[pa.Array]:
        return [side.field(field) for side in (tile, other)]

    lengths = [
        diffs.value_lengths().to_numpy() for diffs in get_field_pair("differences")
    ]
    diff_sizes = np.add.outer(*lengths) - 2 * _intersection_sizes(
        *get_field_pair("differences")
    )
    total_sizes = np.add.outer(*map(np.asarray, get_field_pair("size")))
    matches = np.nonzero(rule.links((total_sizes - diff_sizes) // 2, total_sizes))
    edges = np.stack(
        [np.asarray(ids)[i] for ids, i in zip(get_field_pair("component"), matches)]
    )
    return edges[:, edges[0] != edges[1]]


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets in ``left`` and ``right``."""
    common = np.intersect1d(left.flatten(), right.flatten())
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_AT_ONCE):
        columns = common[start : start + _COLUMNS_AT_ONCE]
        overlaps += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int64)
    return overlaps


def _incidence_matrix(sets: pa.ListArray, columns: np.ndarray) -> np.ndarray:
    values = sets.flatten().to_numpy()
    indices = columns.searchsorted(values)
    found = columns.take(indices, mode="clip") == values
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    matrix[
        lengths_to_parent_indices(sets.value_lengths().to_numpy())[found],
        indices[found],
    ] = 1
    return matrix
