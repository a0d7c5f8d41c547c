"""Mine (anchor, positive, hard negative) triplets for training embedding models.

Vectors are stored once with their segment statistics. Blocks of anchors scan them twice: first for
the top rows with the anchor's label, then for the top rows with other labels that score just below
each positive. :mod:`~termloom.llm.segment_bounds` prunes rows whose score is provably too high or
below the current top k, and the remaining rows are scored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.query_blocks import (
    BLOCK_BYTES,
    TopKAccumulator,
    search_in_query_blocks,
)
from termloom.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from termloom.llm.segment_bounds import (
    Summarised,
    score_pairs_within_bounds,
    compute_segment_stats,
)
from termloom.llm.vectors import (
    Rows,
    group_by_dimension,
    is_finite,
    lists_of,
    to_matrix,
    quantise,
)
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import stage

_INDEX_SCHEMA = "id long, label string, vector array<int>, means array<float>, deviations array<float>"
_HITS_SCHEMA = "anchor long, band long, id long, score long"
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_TILE_SIZE = 512


@dataclass(frozen=True)
class SegmentIndex:
    """Vector index whose ``(id, label, vector, means, deviations)`` rows can be saved as a table."""

    rows: DataFrame


def index_segments(vectors: DataFrame, scale: int = 256) -> SegmentIndex:
    """Index ``(vec_id, label, embedding)`` rows, quantising components to ``floor(scale * x)``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Other
    columns are ignored. The job fails if components are large enough that a score could overflow
    64 bits; lower ``scale`` in that case.
    """
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id",
        "string(label) AS label",
        "CAST(embedding AS array<double>) AS vector",
    )
    valid_rows = rows.dropna().filter(is_finite("vector"))
    return SegmentIndex(
        stage(valid_rows.mapInArrow(partial(_summarise, scale), _INDEX_SCHEMA))
    )


def mine_hard_negatives(
    index: SegmentIndex,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` rows.

    Anchors are the rows of ``index`` that satisfy ``is_anchor``. Candidates are ranked by descending
    inner product with the anchor, with ties broken by the smaller id. An anchor's positives are the
    top ``n_positives`` rows with its label. For each positive, the negatives are the top
    ``n_negatives`` rows with other labels that score from ``percent`` to 100 percent of its score,
    ranked from 1. A positive that scores below zero therefore has no negatives. The result is exact.

    Vectors are compared only within the same dimension, and never with rows of the same id. Identical
    rows are deduplicated. Distinct rows that share an id are separate anchors; as a candidate, the
    id counts once, with its best qualifying score. An empty index gives an empty result.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= percent <= 100:
        raise ValueError(
            "n_positives and n_negatives must be positive, and percent in [0, 100]"
        )
    anchors = index.rows.filter(is_anchor).distinct()
    anchors = stage(
        anchors.select(F.monotonically_increasing_id().alias("anchor"), "*")
    )

    def make_band(band_id: Column, low: Column, high: Column) -> Column:
        return F.struct(
            band_id.cast("long").alias("band"), low.alias("low"), high.alias("high")
        )

    def search(queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        scan = partial(_scan, same_label, k)
        return search_in_query_blocks(
            index.rows, queries, scan, _HITS_SCHEMA, partial(_best, k), block_bytes
        )

    positive_bands = F.array(
        make_band(F.col("id"), F.lit(_LOWEST + 1), F.lit(_HIGHEST))
    )
    positives = search(
        anchors.withColumn("bands", positive_bands), True, n_positives
    ).selectExpr(
        "anchor", "band AS anchor_id", "id AS positive_id", "score AS positive_score"
    )
    score = F.col("positive_score")
    min_score = F.ceil(score.cast("decimal(19)") * percent / 100).cast("long")
    negative_bands = F.collect_list(
        make_band(F.col("positive_id"), min_score, score)
    ).alias("bands")
    bands = positives.filter(min_score <= score).groupBy("anchor").agg(negative_bands)
    negatives = search(
        join_lookup(anchors, bands, "anchor", skewed=False), False, n_negatives
    )
    negatives = negatives.selectExpr(
        "anchor",
        "band AS positive_id",
        "rank",
        "id AS negative_id",
        "score AS negative_score",
    )
    return join_lookup(
        negatives, positives, ["anchor", "positive_id"], skewed=False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _summarise(
    scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, rows in (group for batch in batches for group in group_by_dimension(batch)):
        points = quantise(to_matrix(rows["vector"]), scale)
        columns = map(
            lists_of, (points.astype(np.int32), *compute_segment_stats(points))
        )
        names = ["id", "label", "vector", "means", "deviations"]
        yield pa.record_batch([rows["id"], rows["label"], *columns], names)


def _best(k: int, hits: DataFrame) -> DataFrame:
    deduplicated = hits.groupBy("anchor", "band", "id").agg(
        F.max("score").alias("score")
    )
    return top_per_group(deduplicated, ["anchor", "band"], [F.desc("score"), "id"], k)


def _scan(
    same_label: bool, k: int, block: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    searches = {
        dimension: _BandSearch(anchors, same_label, k)
        for dimension, anchors in group_by_dimension(block)
    }
    for dimension, rows in (
        group for batch in batches for group in group_by_dimension(batch)
    ):
        if dimension in searches:
            searches[dimension].scan(rows)
    return (search.hits() for search in searches.values())


def _read_summaries(rows: Rows) -> Summarised:
    return Summarised.of(
        *(to_matrix(rows[name]) for name in ("vector", "means", "deviations"))
    )


class _BandSearch:
    """Tracks the running top ``k`` rows in each of an anchor's score ranges (``bands``)."""

    def __init__(self, anchors: pa.Table, same_label: bool, k: int):
        self._same_label = same_label
        self._numbers = anchors["anchor"].to_numpy()
        self._ids = anchors["id"].to_numpy()
        self._known_labels = anchors["label"].unique()
        self._labels = self._label_codes(anchors)
        self._anchors = _read_summaries(anchors)
        self._n_bands = pc.list_value_length(anchors["bands"]).to_numpy()
        self._offsets = lengths_to_offsets(self._n_bands)
        bands = pc.list_flatten(anchors["bands"]).flatten()
        self._bands, self._lows, self._highs = (field.to_numpy() for field in bands)
        self._best = TopKAccumulator(len(self._bands), k, _LOWEST)

    def scan(self, rows: pa.RecordBatch) -> None:
        ids = rows["id"].to_numpy()
        labels = self._label_codes(rows)
        summaries = _read_summaries(rows)
        for anchor_start, row_start in product(
            range(0, len(self._ids), _TILE_SIZE), range(0, len(ids), _TILE_SIZE)
        ):
            anchor_tile = slice(anchor_start, anchor_start + _TILE_SIZE)
            row_tile = slice(row_start, row_start + _TILE_SIZE)
            pair_mask = (
                np.equal.outer(self._labels[anchor_tile], labels[row_tile])
                == self._same_label
            )
            pair_mask &= np.not_equal.outer(self._ids[anchor_tile], ids[row_tile])
            anchor_indices, row_indices, scores = score_pairs_within_bounds(
                self._anchors.part(anchor_tile),
                summaries.part(row_tile),
                pair_mask,
                *self._open_range(anchor_tile)
            )
            self._offer(
                anchor_indices + anchor_start, ids[row_indices + row_start], scores
            )

    def hits(self) -> pa.RecordBatch:
        bands, ids, scores = self._best.hits()
        columns = [
            self._numbers[lengths_to_parent_indices(self._n_bands)[bands]],
            self._bands[bands],
            ids,
            scores,
        ]
        return pa.record_batch(columns, ["anchor", "band", "id", "score"])

    def _label_codes(self, rows: Rows) -> np.ndarray:
        return pc.index_in(rows["label"], self._known_labels).fill_null(-1).to_numpy()

    def _open_range(self, anchor_tile: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's minimum and maximum score that could still qualify for any band."""
        offsets = self._offsets[anchor_tile.start : anchor_tile.stop + 1]
        bands = slice(offsets[0], offsets[-1])
        starts = offsets[:-1] - offsets[0]
        min_scores = np.maximum(self._lows[bands], self._best.floors()[bands])
        return np.minimum.reduceat(min_scores, starts), np.maximum.reduceat(
            self._highs[bands], starts
        )

    def _offer(
        self, anchor_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        band_counts = self._n_bands[anchor_indices]
        bands = concat_ranges(self._offsets[anchor_indices], band_counts)
        ids = np.repeat(ids, band_counts)
        scores = np.repeat(scores, band_counts)
        in_band = (self._lows[bands] <= scores) & (scores <= self._highs[bands])
        self._best.offer(bands[in_band], ids[in_band], scores[in_band])
