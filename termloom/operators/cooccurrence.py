"""Document-level term co-occurrence.

The counts are the sparse product of the matrix and its transpose. Three optimisations limit the
cost without changing the result: terms with low document frequency are pruned first, long documents
are split into slices that are paired in separate tasks, and the longest documents are only probed
for existing candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.statistics import (
    doc_term_counts,
    document_count,
    document_frequency,
)
from termloom.plans.components import connected_components
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint
from termloom.plans.sizes import shuffle_partitions

# Approximate number of terms per document slice. This bounds the fan-out of each row.
TERMS_PER_SLICE = 512

_PAIR = ["term_id_a", "term_id_b"]


def term_cooccurrence(cells: DataFrame, min_docs: int = 3) -> DataFrame:
    """Return ``(term_id_a, term_id_b, n_docs, lift)`` for term pairs with ``n_docs >= min_docs``."""
    lift = F.expr("n_docs / doc_freq_a / doc_freq_b") * document_count(cells).scalar()
    return count_shared_documents(cells, min_docs).select(
        *_PAIR, "n_docs", lift.alias("lift")
    )


def term_groups(
    cells: DataFrame, min_docs: int = 3, min_jaccard: float = 0.2
) -> DataFrame:
    """Group linked terms into connected components, returning ``(term_id, group_id, group_size)``.

    Two terms are linked if they share at least ``min_docs`` documents and their document sets have
    a Jaccard similarity of at least ``min_jaccard``. ``group_id`` is the group's smallest term id.
    """
    jaccard = F.expr("n_docs / (doc_freq_a + doc_freq_b - n_docs)")
    # Prune pairs whose document frequencies differ too much to reach the Jaccard threshold.
    edges = count_shared_documents(cells, min_docs, min_ratio=min_jaccard).filter(
        jaccard >= min_jaccard
    )
    components = connected_components(edges, *_PAIR).toDF("term_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(components, group_sizes, "group_id")


def count_shared_documents(
    cells: DataFrame, min_docs: int, min_ratio: float = 0
) -> DataFrame:
    """Return exact counts for term pairs that co-occur in at least ``min_docs`` documents.

    Returns ``term_id_a`` < ``term_id_b``, ``n_docs``, ``doc_freq_a`` and ``doc_freq_b``.
    The ratio of the smaller document frequency to the larger must be at least ``min_ratio``.
    """
    terms = checkpoint_lookup_table(
        document_frequency(cells).filter(F.col("doc_freq") >= min_docs)
    )
    postings = join_lookup(
        cells.select("term_id", "doc_id"), terms, "term_id", "left_semi"
    )
    long_doc_lengths = checkpoint_lookup_table(
        doc_term_counts(cells).filter(F.col("n_terms") > TERMS_PER_SLICE)
    )

    def count_pairs(pairs: DataFrame) -> DataFrame:
        if min_ratio:
            ratio = F.expr(
                "least(doc_freq_a, doc_freq_b) / greatest(doc_freq_a, doc_freq_b)"
            )
            pairs = _with_doc_frequencies(pairs, terms).filter(ratio >= min_ratio)
        return pairs.groupBy(_PAIR).agg(F.count("*").alias("n_docs"))

    if long_doc_lengths.rows.isEmpty():
        counts = count_pairs(
            _pair_within_slices(_slice_postings(postings.withColumn("slice", F.lit(0))))
        )
    else:
        # Prefix filtering: withhold each term's min_docs - 1 longest documents. A qualifying pair
        # must also share a document withheld for neither term, so it still becomes a candidate.
        long_doc_postings = checkpoint(
            join_lookup(postings, long_doc_lengths, "doc_id")
        )
        longest_docs = top_per_group(
            long_doc_postings, "term_id", [F.desc("n_terms"), "doc_id"], min_docs - 1
        )
        withheld = checkpoint_lookup_table(longest_docs.select("term_id", "doc_id"))
        active = join_lookup(
            long_doc_postings,
            withheld,
            ["term_id", "doc_id"],
            "left_anti",
            skewed=False,
        )
        short_doc_postings = join_lookup(
            postings, long_doc_lengths, "doc_id", "left_anti"
        )
        candidates = checkpoint(
            count_pairs(_generate_sliced_pairs(short_doc_postings, active))
        )
        # A document withheld for both terms is counted by the first probe only.
        probe_hits = _probe_withheld_postings(
            candidates, withheld, *_PAIR, long_doc_postings
        ).union(_probe_withheld_postings(candidates, withheld, *_PAIR[::-1], active))
        counts = (
            candidates.union(probe_hits)
            .groupBy(_PAIR)
            .agg(F.sum("n_docs").alias("n_docs"))
        )
    return _with_doc_frequencies(counts.filter(F.col("n_docs") >= min_docs), terms)


def _with_doc_frequencies(pairs: DataFrame, terms: LookupTable) -> DataFrame:
    for side in "ab":
        term_lookup = terms.renamed(
            term_id=f"term_id_{side}", doc_freq=f"doc_freq_{side}"
        )
        pairs = join_lookup(pairs, term_lookup, f"term_id_{side}")
    return pairs


def _slice_postings(postings: DataFrame) -> DataFrame:
    # Fix the partition count: coalescing by input size would ignore the downstream fan-out.
    repartitioned = postings.repartition(
        shuffle_partitions(postings.sparkSession), "doc_id", "slice"
    )
    sorted_ids = F.sort_array(F.collect_list("term_id"))
    return repartitioned.groupBy("doc_id", "slice").agg(sorted_ids.alias("ids"))


def _pair_within_slices(slices: DataFrame) -> DataFrame:
    exploded = slices.selectExpr("ids", "posexplode(ids) AS (place, term_id_a)")
    return exploded.selectExpr(
        "term_id_a", "explode(slice(ids, place + 2, size(ids))) AS term_id_b"
    )


def _generate_sliced_pairs(
    short_doc_postings: DataFrame, long_doc_postings: DataFrame
) -> DataFrame:
    """Generate term pairs within each slice and across the slices of each long document."""
    slice_no = F.pmod(F.xxhash64("term_id"), F.ceil(F.col("n_terms") / TERMS_PER_SLICE))
    long_doc_slices = checkpoint(
        _slice_postings(long_doc_postings.withColumn("slice", slice_no))
    )
    other_slices = long_doc_slices.selectExpr(
        "doc_id", "slice AS other_slice", "ids AS other_ids"
    )
    cross_slice_pairs = (
        long_doc_slices.join(other_slices, "doc_id")
        .filter("slice < other_slice")
        .repartition(
            shuffle_partitions(long_doc_postings.sparkSession),
            "doc_id",
            "slice",
            "other_slice",
        )
        .selectExpr("explode(ids) AS one", "other_ids")
        .selectExpr("one", "explode(other_ids) AS other")
        .selectExpr(
            "least(one, other) AS term_id_a", "greatest(one, other) AS term_id_b"
        )
    )
    short_doc_slices = _slice_postings(short_doc_postings.withColumn("slice", F.lit(0)))
    return _pair_within_slices(short_doc_slices.union(long_doc_slices)).union(
        cross_slice_pairs
    )


def _probe_withheld_postings(
    pairs: DataFrame,
    withheld: LookupTable,
    holder: str,
    other: str,
    postings: DataFrame,
) -> DataFrame:
    """Emit a count of 1 per document withheld for term ``holder`` that contains term ``other``."""
    probes = join_lookup(pairs.select(_PAIR), withheld.renamed(term_id=holder), holder)
    other_postings = postings.selectExpr(f"term_id AS {other}", "doc_id")
    hits = join_lookup(
        probes, other_postings, [other, "doc_id"], "left_semi", skewed=False
    )
    return hits.selectExpr(*_PAIR, "1L AS n_docs")
