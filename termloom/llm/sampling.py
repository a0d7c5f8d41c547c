"""Size-bounded sampling of labelled texts for training classifiers."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_TEXT_BYTES = 256

# Hashes fall into log-scale buckets about 1% wide, giving 4,033 buckets regardless of row count.
_STEPS_PER_DOUBLING = 64


def stratified_sample(
    examples: DataFrame,
    bytes_per_label: int,
    preprocess: Callable[[str], Column] = F.col,
) -> pa.Table:
    """Sample distinct, untruncated ``(label, text)`` rows, up to ``bytes_per_label`` per label.

    The texts with the lowest hashes are selected, so the sample is independent of partitioning and
    duplicates count once. A histogram of the hashes gives the cutoff for each label's byte budget.
    The caller must bound the number of labels. ``preprocess`` is applied only to the sampled texts
    and must not make them longer.
    """
    size = F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES))
    row_hash = F.shiftrightunsigned(F.xxhash64("label", "text"), 1)
    bucket = F.floor(F.log2(F.col("draw") + 1.0) * _STEPS_PER_DOUBLING)
    hashed = examples.select(
        "label", "text", row_hash.alias("draw"), size.alias("size")
    ).dropna()
    hashed = hashed.where(F.col("size") <= bytes_per_label)

    grouped = hashed.drop("text").distinct().groupBy("label", bucket.alias("step"))
    histogram = (
        grouped.agg(F.sum("size").alias("total"))
        .toArrow()
        .to_pandas()
        .sort_values("step")
    )
    within_budget = histogram[
        histogram.groupby("label").total.cumsum() <= bytes_per_label
    ]
    is_sampled = F.when(F.lit(False), False)
    for label, max_bucket in within_budget.groupby("label").step.max().items():
        is_sampled = is_sampled.when(F.col("label") == label, bucket <= max_bucket)
    sample = hashed.where(is_sampled).distinct().withColumn("text", preprocess("text"))
    return sample.toArrow().sort_by("draw").select(["label", "text"])
