"""Iterative pruning of rare terms and sparse documents until convergence."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.pruning import MIN_TOTAL
from termloom.plans.components import connected_components
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import checkpoint, stage

# Most matrices converge in fewer passes. Needing more indicates chains of dependent documents.
_PASSES_BETWEEN_CHAINS = 4

# Up to this many pruned ids are pushed down as an IN filter, so the scan can skip row groups.
_MAX_LISTED_IDS = 1000


def prune_to_fixed_point(
    cells: DataFrame, min_total: int = MIN_TOTAL, min_cells: int = 3
) -> DataFrame:
    """Return the largest subset with ``min_total`` per term and ``min_cells`` per document.

    Dropping a term can push a document below its threshold, and vice versa. Each has a ``surplus``
    over its threshold, computed once, and is pruned when that turns negative. A pass reads only the
    newly pruned cells and subtracts them from the other side. Long chains are pruned in one step.
    """
    terms = stage(
        cells.groupBy("term_id").agg((F.sum("freq") - min_total).alias("surplus"))
    )
    documents = cells.groupBy("doc_id").agg((F.count("*") - min_cells).alias("surplus"))
    pruned = _find_pruned_cells(cells, terms) or cells.limit(0)
    for n_passes in itertools.count(1):
        documents = _charged(documents, pruned, F.count("*"))
        if n_passes % _PASSES_BETWEEN_CHAINS == 0:
            documents = _cascade_pruning(cells, terms, documents)
        if not (pruned := _find_pruned_cells(cells, documents)):
            break
        terms = _charged(_filter_surviving(terms), pruned, F.sum("freq"))
        documents = _filter_surviving(documents)
        if not (pruned := _find_pruned_cells(cells, terms)):
            break
    remaining = join_lookup(cells, _filter_surviving(terms), "term_id", "left_semi")
    return join_lookup(remaining, _filter_surviving(documents), "doc_id", "left_semi")


def _filter_surviving(side: DataFrame) -> DataFrame:
    return side.filter("surplus >= 0")


def _find_pruned_cells(cells: DataFrame, side: DataFrame) -> DataFrame | None:
    """Return the cells of any terms or documents with a negative surplus, or else ``None``."""
    key = side.columns[0]
    pruned_ids = side.filter("surplus < 0").select(key)
    ids = [row[0] for row in pruned_ids.take(_MAX_LISTED_IDS + 1)]
    if len(ids) > _MAX_LISTED_IDS:
        return join_lookup(cells, pruned_ids, key, "left_semi")
    return (
        cells.filter(f"{key} IN ({', '.join(f'{id_}L' for id_ in ids)})")
        if ids
        else None
    )


def _charged(side: DataFrame, lost: DataFrame, loss: Column) -> DataFrame:
    key = side.columns[0]
    with_loss = side.join(lost.groupBy(key).agg(loss.alias("loss")), key, "left")
    return stage(with_loss.selectExpr(key, "surplus - coalesce(loss, 0) AS surplus"))


def _cascade_pruning(
    cells: DataFrame, terms: DataFrame, documents: DataFrame
) -> DataFrame:
    """Mark for pruning all documents connected to a pruned document through critical cells.

    A cell is critical if both its term and its document need it to meet their thresholds. Pruning
    either prunes the other, so a connected component of any size can be pruned at once.
    """
    critical = join_lookup(cells, _filter_surviving(terms), "term_id").filter(
        "surplus < freq"
    )
    critical = checkpoint(
        join_lookup(critical, documents.filter("surplus <= 0"), "doc_id", "left_semi")
    )
    anchors = critical.groupBy("term_id").agg(F.min("doc_id").alias("anchor"))
    edges = join_lookup(critical, anchors, "term_id").filter("doc_id != anchor")
    components = connected_components(edges, "doc_id", "anchor").withColumnRenamed(
        "node", "doc_id"
    )
    labelled = stage(documents.join(components, "doc_id", "left"))
    pruned = (
        labelled.filter("surplus < 0")
        .groupBy("component")
        .agg(F.min("surplus").alias("least"))
    )
    return stage(
        join_lookup(labelled, pruned, "component", "left").select(
            "doc_id", F.coalesce("least", "surplus").alias("surplus")
        )
    )
