"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Identical shingle sets are deduplicated first. Sets whose signatures match on a band share a bucket.
Buckets are neither capped nor expanded into all pairs. Instead, each member is compared with the
bucket's most central member, its pivot, so a group of near duplicates takes one comparison per
member. Any remaining edges between the other members are found by :mod:`termloom.llm.pivot_stars`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import lengths_of, make_text_udf
from termloom.llm.circulant import (
    CirculantMinHash,
    MinHashConfig,
    band_buckets,
    shingle_sets,
)
from termloom.llm.documents import with_doc_key, keep_representatives
from termloom.llm.pivot_stars import STAR_SCHEMA, star_components
from termloom.llm.ragged import chunk_by_size
from termloom.llm.vectors import lists_of
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import stage

_SKETCH_SCHEMA = "digest binary, size long, buckets array<long>"
_COMPARE_BATCH_BYTES = 4 << 20


def find_minhash_clusters(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig(), tile_size: int = 1024
) -> DataFrame:
    """Cluster ``docs`` by full text, returning ``(doc_id, n_shingles, component_id, kept)`` per row.

    Documents are matched according to ``rule``, and every match is verified on the full shingle
    sets. ``component_id`` is the smallest ``doc_id`` in the document's connected component, and
    ``kept`` is true if that is the document's own id. ``tile_size`` limits how many sets a task
    compares pairwise at once and does not affect the result.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows each get a result.
    Null ids sort last, so ``component_id`` is null only if every id in the cluster is null.
    Other columns are ignored regardless of name, and empty input produces an empty result.
    """
    return _assign_representatives(docs, rule, tile_size).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_minhash_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig(), tile_size: int = 1024
) -> DataFrame:
    """Keep exactly one row, with all columns, per cluster from :func:`find_minhash_clusters`.

    The row with the smallest id is kept. Ties are broken by text hash.
    """
    members = stage(_assign_representatives(docs, rule, tile_size))
    return keep_representatives(docs, members, members.filter("key = leader"))


def _assign_representatives(
    docs: DataFrame, rule: MinHashConfig, tile_size: int
) -> DataFrame:
    """Return ``(key, size, leader)`` per row, where ``leader`` is the smallest key in its cluster."""
    keyed_docs = with_doc_key(docs)
    sketch_udf = make_text_udf(
        docs.sparkSession, partial(_Sketcher, rule), _SKETCH_SCHEMA
    )
    sketches = stage(
        keyed_docs.select("key", sketch_udf("doc.text").alias("it")).select(
            "key", "it.*"
        )
    )
    by_digest = sketches.filter("size > 0").groupBy("digest")
    by_digest = by_digest.agg(
        F.min("key").alias("key"), F.first("buckets").alias("buckets")
    )
    nodes = stage(by_digest.withColumn("node", F.monotonically_increasing_id()))

    components = star_components(
        _build_pivot_stars(keyed_docs, nodes, rule), rule, tile_size
    )
    clustered = stage(
        join_lookup(nodes.drop("buckets"), components, "node", skewed=False)
    )
    representatives = clustered.groupBy("component").agg(F.min("key").alias("leader"))
    assignments = join_lookup(clustered, representatives, "component").select(
        "digest", "leader"
    )
    singletons = join_lookup(
        nodes, components, "node", "left_anti", skewed=False
    ).select("digest", "key")
    representative_lookup = LookupTable(
        assignments.union(singletons), fits_broadcast=False
    )
    members = join_lookup(
        sketches.drop("buckets"), representative_lookup, "digest", "left"
    )
    return members.select("key", "size", F.coalesce("leader", "key").alias("leader"))


def _build_pivot_stars(
    keyed_docs: DataFrame, nodes: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Compare each shingle set with the pivots of its buckets, returning ``STAR_SCHEMA`` rows.

    The pivot is the member whose shared buckets have the largest total size. Among near duplicates,
    this is the original or its closest copy, and most of their buckets select the same pivot.
    """
    bucket = F.explode("buckets").alias("bucket")
    members = nodes.select("node", bucket)
    shared_buckets = checkpoint_lookup_table(
        members.groupBy("bucket").count().filter("count > 1"), "count"
    )
    candidates = stage(
        join_lookup(members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
    )
    memberships = candidates.select("node", "company", bucket)
    pivots = memberships.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).node.alias("pivot"),
        F.count("*").alias("count"),
    )
    pairs = join_lookup(
        memberships, checkpoint_lookup_table(pivots, "count"), "bucket"
    ).select("node", "pivot")
    pairs = stage(pairs.filter("node != pivot").distinct())

    # Shuffle only the candidates' texts, which are half the size of their hashed shingles.
    candidate_keys = join_lookup(
        nodes.select("key", "node"), candidates.select("node"), "node", skewed=False
    )
    texts = (
        join_lookup(keyed_docs, candidate_keys, "key")
        .select("node", "doc.text")
        .dropDuplicates(["node"])
    )
    texts = LookupTable(stage(texts), fits_broadcast=False)
    pivot_texts = texts.renamed(node="pivot", text="pivot_text")
    pivot_texts = join_lookup(
        pairs.groupBy("pivot").count(), pivot_texts, "pivot", skewed=False
    )
    pairs = join_lookup(pairs, texts, "node", skewed=False)
    pairs = join_lookup(pairs, checkpoint_lookup_table(pivot_texts, "count"), "pivot")
    return stage(pairs.mapInArrow(partial(_compare_to_pivots, rule), STAR_SCHEMA))


def _compare_to_pivots(
    rule: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in ("text", "pivot_text")
        )
        for pairs in (
            batch[chunk] for chunk in chunk_by_size(sizes, _COMPARE_BATCH_BYTES)
        ):
            _, first_indices, pivot_indices = np.unique(
                pairs["pivot"], return_index=True, return_inverse=True
            )
            pivots = shingle_sets(
                pairs["pivot_text"].take(first_indices), rule.shingle_words
            )
            members = shingle_sets(pairs["text"], rule.shingle_words)
            extra = [
                _set_difference(member, pivots[i])
                for member, i in zip(members, pivot_indices)
            ]
            missing = [
                _set_difference(pivots[i], member)
                for member, i in zip(members, pivot_indices)
            ]
            columns = {
                "node": pairs["node"],
                "pivot": pairs["pivot"],
                "size": lengths_of(members),
                "extra": pa.array(extra, pa.list_(pa.int64())),
                "missing": pa.array(missing, pa.list_(pa.int64())),
            }
            yield pa.record_batch(columns)


def _set_difference(shingles: np.ndarray, other_shingles: np.ndarray) -> np.ndarray:
    return shingles[
        other_shingles.take(other_shingles.searchsorted(shingles), mode="clip")
        != shingles
    ]


class _Sketcher:
    def __init__(self, rule: MinHashConfig):
        self._rule = rule
        self._minhash = CirculantMinHash(rule.bands * rule.band_rows)

    def __call__(self, texts: pa.Array) -> pa.Array:
        doc_shingles = shingle_sets(texts, self._rule.shingle_words)
        signatures = np.stack(list(map(self._minhash.signature, doc_shingles)))
        fields = {
            "digest": list(map(xxhash.xxh3_128_digest, doc_shingles)),
            "size": lengths_of(doc_shingles),
            "buckets": lists_of(band_buckets(signatures, self._rule.band_rows)),
        }
        return pa.record_batch(fields).to_struct_array()
