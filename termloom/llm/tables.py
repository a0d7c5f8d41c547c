"""Reader for the Parquet tables of a training corpus, each stored as ``<folder>/<name>.parquet``.

============= =============================================
documents     doc_id, text, lang, source, n_chars
labels        doc_id, toxic (0 or 1), for some documents
benchmark     item_id, text
conversations conv_id, turn, role, text
embeddings    vec_id, embedding, label
pages         page_id, url, html
============= =============================================
"""

from pyspark.sql import DataFrame, SparkSession

from termloom.sources import storage
from termloom.sources.tables import repartition_if_needed


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` with its stored schema, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        spark.read.parquet(storage.get_readable_path(spark, f"{folder}/{name}.parquet"))
    )
