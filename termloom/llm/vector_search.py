"""Approximate search for the largest inner products, in a sharded robust-pruned graph.

Vectors are dealt to shards by a hash of the whole row, so that no cluster, id or flood of copies
crowds one. A task builds the graph of a shard, and the shard stays put: blocks of queries pass it.

Vectors that are null, empty or zero, that hold a null or non-finite component, or whose id is null
take no part. Vectors are compared only with those of the same dimension. Repeated rows count once,
and an id with several vectors is scored by the best of them. Other columns are ignored, and an
empty table of vectors or of queries gives an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.pruned_graph import GraphConfig, build_graph, search_graph
from termloom.llm.query_blocks import (
    BLOCK_BYTES,
    TopKAccumulator,
    search_in_query_blocks,
)
from termloom.llm.ragged import lengths_to_offsets, concat_ranges
from termloom.llm.vectors import (
    group_by_dimension,
    is_finite,
    lists_of,
    to_matrix,
    paired_inner_products,
)
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint
from termloom.plans.sizes import shuffle_partitions

_NODE_SCHEMA_TEMPLATE = (
    "shard long, node long, ids array<long>, vector {}, edges array<int>, entry boolean"
)
_HIT_SCHEMA = "query_id long, vec_id long, score double"
_NODE_BYTES = 256
_MIN_SHARD_SIZE = 4096
_CANDIDATES_AT_ONCE = 1 << 20

# A beam this many times narrower than its shard visits most of the nodes anyway.
_NODES_PER_BEAM_SLOT = 4
_FLOAT32_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VectorIndex:
    """``nodes`` has a row for each distinct vector of a shard, with its ``ids`` and ``edges``.

    It is a plain table: save it, and wrap what is read back in a new ``VectorIndex``. Unless it is
    ``arranged``, with the rows of each shard together in one partition, a search shuffles it once.
    """

    nodes: DataFrame
    arranged: bool = False


@dataclass(frozen=True)
class BeamSearchConfig:
    """How thoroughly to search.

    In every shard, up to ``audited`` queries of each block are also answered exactly. The beam
    starts at ``width`` and is doubled until it finds ``min_recall`` of their true neighbours there.
    """

    width: int = 128
    min_recall: float = 0.95
    audited: int = 64


def build_index(
    vectors: DataFrame, shard_bytes: int = 32 << 20, shape: GraphConfig = GraphConfig()
) -> VectorIndex:
    """Index every usable ``(vec_id, embedding)`` row, in shards of about ``shard_bytes``.

    Shards are smaller if there would otherwise be too few to keep the cluster's cores busy.
    """

    def build(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        distinct, node_of, copies = np.unique(
            to_matrix(table["vector"]), axis=0, return_inverse=True, return_counts=True
        )
        edges, entries = build_graph(distinct.astype(float), shape)
        ids = table["id"].to_numpy()[np.argsort(node_of, kind="stable")]
        nodes = np.arange(len(distinct))
        columns = {
            "shard": pa.repeat(key[0], len(nodes)),
            "node": nodes,
            "ids": pa.ListArray.from_arrays(lengths_to_offsets(copies), ids),
            "vector": lists_of(distinct),
            "edges": lists_of(edges),
            "entry": np.isin(nodes, entries),
        }
        return pa.table(columns)

    rows = _filter_valid_vectors(vectors).withColumn("dimension", F.size("vector"))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    by_size = f"ceil(count(*) * (8 * dimension + {_NODE_BYTES}) / {shard_bytes})"
    n_shards = F.expr(
        f"greatest({by_size}, least({cores}, count(*) DIV {_MIN_SHARD_SIZE})) AS n"
    )
    counts = checkpoint_lookup_table(rows.groupBy("dimension").agg(n_shards))
    shard = "shiftleft(bigint(dimension), 32) + pmod(xxhash64(id, vector), n) AS shard"
    dealt = join_lookup(rows.distinct(), counts, "dimension").selectExpr(
        "id", "vector", shard
    )
    schema = _NODE_SCHEMA_TEMPLATE.format(dict(rows.dtypes)["vector"])
    nodes = _by_shard(dealt).groupBy("shard").applyInArrow(build, schema)
    return VectorIndex(checkpoint(nodes), arranged=True)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam: BeamSearchConfig | None = BeamSearchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best found for each ``(vec_id, embedding)``.

    ``score`` is the inner product of the original vectors in double precision. Ranks count from 1,
    and a query never finds its own id. Ties go to the smaller id, and a query's beam is widened for
    as long as a tie may reach beyond it. Without a ``beam``, queries are compared with all vectors.
    """
    nodes = index.nodes
    if not index.arranged:
        nodes = checkpoint(_by_shard(nodes).sortWithinPartitions("shard"))

    def best(hits: DataFrame) -> DataFrame:
        distinct = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return top_per_group(distinct, "query_id", [F.desc("score"), "vec_id"], k)

    search = partial(_search_shards, k, beam)
    asked = _filter_valid_vectors(queries).distinct()
    # Once more over all blocks, since the vectors of one id may lie in two of them.
    found = best(
        search_in_query_blocks(nodes, asked, search, _HIT_SCHEMA, best, block_bytes)
    )
    return found.select("query_id", "rank", "vec_id", "score")


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that were ``found``; 1 if there are none."""
    pair = ["query_id", "vec_id"]
    compared = exact.select(pair).join(
        found.select(*pair, F.lit(1).alias("hit")), pair, "left"
    )
    hits, wanted = compared.agg(F.count("hit"), F.count("*")).first()
    return hits / wanted if wanted else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Single-precision vectors are stored and shuffled as they are, and widened by the tasks."""
    rows = vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    return rows.dropna().filter(
        is_finite("vector") & F.exists("vector", lambda x: x != 0)
    )


def _by_shard(rows: DataFrame) -> DataFrame:
    # A fixed number of partitions: merging them by input size would overlook the work to come.
    return rows.repartition(shuffle_partitions(rows.sparkSession), "shard")


def _search_shards(
    k: int,
    beam: BeamSearchConfig | None,
    block: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    searches = {
        length: (
            rows["id"].to_numpy(),
            _to_vector_matrix(rows),
            TopKAccumulator(len(rows), k, -np.inf),
        )
        for length, rows in group_by_dimension(block.sort_by("id"))
    }
    for nodes in _assemble_shards(batches):
        if (dimension := len(nodes["vector"][0])) in searches:
            query_ids, queries, best = searches[dimension]
            for asked, ids, scores in _Shard(nodes, k).hits(queries, beam):
                others = query_ids[asked] != ids
                best.offer(asked[others], ids[others], scores[others])
    for query_ids, _, best in searches.values():
        asked, ids, scores = best.hits()
        yield pa.record_batch(
            {"query_id": query_ids[asked], "vec_id": ids, "score": scores}
        )


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return to_matrix(rows["vector"]).astype(float, copy=False)


def _assemble_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["shard"]).run_ends.to_pylist()]
        )
    )
    for _, parts in groupby(runs, lambda run: run["shard"][0]):
        yield pa.Table.from_batches(parts).sort_by("node")


class _Shard:
    def __init__(self, nodes: pa.Table, k: int):
        self._k = k
        self._vectors = _to_vector_matrix(nodes)
        self._edges = to_matrix(nodes["edges"])
        self._entries = np.flatnonzero(nodes["entry"].to_numpy())
        self._ids = pc.list_flatten(nodes["ids"]).to_numpy()
        self._offsets = lengths_to_offsets(
            pc.list_value_length(nodes["ids"]).to_numpy()
        )
        # So many nodes hold k ids besides that of the query, even if some ids are at several.
        self._depth = min(
            k + 1 + len(self._ids) - len(np.unique(self._ids)), len(nodes)
        )

    def hits(
        self, queries: np.ndarray, beam: BeamSearchConfig | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """The query, id and score of each query's best hits, and of all that tie with those."""
        width = self._audited_width(queries, beam) if beam else None
        waiting = np.arange(len(queries))
        while len(waiting):
            step = _CANDIDATES_AT_ONCE // (width or len(self._vectors)) + 1
            undecided = []
            for asked in np.split(waiting, range(step, len(waiting), step)):
                nodes, contending = self._contenders(queries[asked], width)
                overflows = contending.all(axis=1) & (
                    nodes.shape[1] < len(self._vectors)
                )
                undecided.append(asked[overflows])
                rows, places = np.nonzero(contending & ~overflows[:, np.newaxis])
                yield self._scored(queries, asked[rows], nodes[rows, places])
            waiting = np.concatenate(undecided)
            width = self._wider(width)

    def _audited_width(self, queries: np.ndarray, beam: BeamSearchConfig) -> int | None:
        sample = queries[
            np.random.default_rng(0).permutation(len(queries))[: beam.audited]
        ]
        is_neighbour = np.pad(self._contenders(sample, None)[1], [(0, 0), (0, 1)])
        width = max(beam.width, 2 * self._depth)
        while width and len(sample):
            found = search_graph(
                self._vectors, self._edges, self._entries, sample, width
            )
            n_right = np.take_along_axis(is_neighbour, found, axis=1).sum(axis=1)
            if np.minimum(n_right / self._depth, 1).mean() >= beam.min_recall:
                break
            width = self._wider(width)
        return width

    def _wider(self, width: int | None) -> int | None:
        return (
            2 * width
            if width and 2 * width * _NODES_PER_BEAM_SLOT <= len(self._vectors)
            else None
        )

    def _contenders(
        self, queries: np.ndarray, width: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each query's beam, or all nodes, and which of them are the best or within rounding."""
        if width:
            nodes = search_graph(
                self._vectors, self._edges, self._entries, queries, width
            )
            scores = np.full(nodes.shape, -np.inf)
            filled = np.nonzero(nodes >= 0)
            scores[filled] = paired_inner_products(
                queries, self._vectors, (filled[0], nodes[filled])
            )
        else:
            scores = queries @ self._vectors.T
            nodes = np.broadcast_to(np.arange(len(self._vectors)), scores.shape)
        last = np.partition(scores, -self._depth, axis=1)[:, [-self._depth]]
        return nodes, (nodes >= 0) & (
            scores >= last - _FLOAT32_TOLERANCE * np.abs(last)
        )

    def _scored(
        self, queries: np.ndarray, asked: np.ndarray, nodes: np.ndarray
    ) -> tuple:
        copies = np.minimum(
            self._offsets[nodes + 1] - self._offsets[nodes], self._k + 1
        )
        scores = paired_inner_products(queries, self._vectors, (asked, nodes))
        ids = self._ids[concat_ranges(self._offsets[nodes], copies)]
        return np.repeat(asked, copies), ids, np.repeat(scores, copies)
