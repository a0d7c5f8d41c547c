"""Sparse, L2-normalised TF-IDF document vectors."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import array_sum, with_optimizer_barrier
from termloom.functions.scores import shared_term_products
from termloom.operators.weighting import with_idf
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import stage


def document_vectors(matrix: DataFrame) -> DataFrame:
    """Return ``(doc_id, term_ids, weights)``, weighted by count times IDF and L2-normalised."""
    return build_unit_vectors(with_idf(matrix, matrix))


def build_unit_vectors(entries: DataFrame, by_weight: bool = False) -> DataFrame:
    """Aggregate ``(doc_id, term_id, freq, idf)`` into unit vectors weighted by count times IDF.

    Terms are sorted ascending by id, or by weight if ``by_weight`` is set. Zero vectors are
    dropped. A vector has one entry per distinct term, so its size is bounded by the vocabulary
    regardless of document length.
    """
    weighted = entries.selectExpr("doc_id", "term_id", "freq * idf AS weight")
    entry = (
        F.struct("weight", "term_id") if by_weight else F.struct("term_id", "weight")
    )
    # Map-side collect_list does not reduce the data, so shuffle first and sort only once.
    aggregated = (
        weighted.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.expr("sqrt(sum(weight * weight)) AS norm"),
        )
    )
    weights_expr = "transform(entries.weight, weight -> weight / norm) AS weights"
    return aggregated.filter("norm > 0").selectExpr(
        "doc_id", "entries.term_id AS term_ids", weights_expr
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode vectors into one ``(term_id, weight)`` row per entry, keeping the other columns."""
    other_cols = [
        name for name in vectors.columns if name not in ("term_ids", "weights")
    ]
    entries = F.inline(F.arrays_zip("term_ids", "weights")).alias("term_id", "weight")
    return vectors.select(*other_cols, entries)


def with_cosine(
    pairs: DataFrame, vectors: LookupTable, left: str, right: str
) -> DataFrame:
    """Compute ``cosine`` similarity and the shared term count ``n_shared`` for each document pair.

    ``left`` and ``right`` name the document id columns. Only ``right`` may be skewed.

    If the vectors are too large to broadcast, the subset referenced by ``right`` is size-checked
    separately. When that subset can be broadcast, no pair is shuffled with a vector attached.
    """
    vector_structs = vectors.rows.select(
        "doc_id", F.struct("term_ids", "weights").alias("vector")
    )
    tables = dict.fromkeys(
        (left, right), LookupTable(vector_structs, vectors.fits_broadcast)
    )
    doc_pairs = pairs.select(left, right)
    if not vectors.fits_broadcast:
        doc_pairs = stage(doc_pairs)
        pair_counts = doc_pairs.groupBy(F.col(right).alias("doc_id")).agg(
            F.count("*").alias("n_pairs")
        )
        tables[right] = checkpoint_lookup_table(
            join_lookup(vector_structs, pair_counts, "doc_id", skewed=False), "n_pairs"
        )
    for side, table in tables.items():
        renamed = table.rows.withColumnsRenamed(
            {"doc_id": side, "vector": f"{side}_vector"}
        )
        doc_pairs = join_lookup(
            doc_pairs, replace(table, rows=renamed), side, "left", skewed=False
        )

    products = shared_term_products(F.col(f"{left}_vector"), F.col(f"{right}_vector"))
    return doc_pairs.select(
        left, right, with_optimizer_barrier(products).alias("products")
    ).select(
        left,
        right,
        array_sum("products").alias("cosine"),
        F.size("products").cast("long").alias("n_shared"),
    )
