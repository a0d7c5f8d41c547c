"""The Parquet tables of a corpus archive, each stored as ``<folder>/<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from termloom.plans.sizes import estimated_bytes
from termloom.sources import storage

SCHEMAS = {
    "article_lines": (
        "path string, line_no long, text string, written_at timestamp, loaded_at timestamp"
    ),
    "stop_words": "line_no long, term string",
    "term_dictionary": "line_no long, term string",
    "doc_dictionary": "line_no long, doc_key string",
    "matrix_cells": "term_id long, doc_id long, freq long",
    "count_lines": "line_id long, line string",
    "pruned_lines": "line_id long, line string",
    "weight_lines": "line_id long, kind string, line string",
    "total_lines": "line_id long, run_name string, line string",
    "file_changes": (
        "change_id long, path string, deleted boolean, text string, changed_at timestamp"
    ),
    "saved_searches": "search_id long, text string",
    "documents": "doc_id long, text string, lang string",
}

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

# Below this size, repartitioning a file costs more than it saves. Rows are partitioned by row
# index to avoid hot-key skew, and in short runs to keep a document's lines together.
_SPREAD_FROM_BYTES = 2 * 1024 * 1024
_SPREAD_RUN = 32


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.get_readable_path(spark, path)
    )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches of bounded size."""
    # By default, Spark ignores a new file whose modification time is more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return reader.option("maxBytesPerTrigger", batch_bytes)


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` with the schema of table ``name``."""
    reader = create_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    if storage.is_file(spark, path):
        # The file source accepts only folders and globs, so express a single file as a glob.
        return reader.parquet(f"{storage.literal(path[:-1])}[{path[-1]}]")
    return reader.parquet(storage.literal(path))


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``rows`` as Parquet and return the saved table."""
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.literal(path))


def write_and_count(rows: DataFrame, path: str, *partition_cols: str) -> int:
    """Write a new Parquet folder partitioned by ``partition_cols`` and return its row count."""
    observation = Observation()
    observed = rows.observe(observation, F.count("*").alias("rows"))
    observed.write.partitionBy(*partition_cols).parquet(path)
    return observation.get["rows"]


def repartition_if_needed(table: DataFrame) -> DataFrame:
    """Repartition a large single-file table whose few row groups would leave most cores idle."""
    spark = table.sparkSession
    files = table._jdf.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) == 1 and estimated_bytes(table) > _SPREAD_FROM_BYTES:
        if 2 * storage.count_row_groups(spark, unquote(files[0])) < cores:
            return table.repartition(
                cores, F.expr(f"_metadata.row_index DIV {_SPREAD_RUN}")
            )
    return table


class Archive:
    """Provides access to the tables in an archive folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read table ``name``."""
        return read_table(self.spark, self.path(name), name)

    def stream(self, name: str) -> DataFrame:
        """Read table ``name`` as a file stream."""
        return stream_table(self.spark, self.path(name), name)

    def corpus(self) -> DataFrame:
        """Read ``article_lines``, partitioned for tokenising."""
        return repartition_if_needed(self.table("article_lines"))

    def documents(self) -> DataFrame:
        """Read ``documents``, partitioned for tokenising."""
        return repartition_if_needed(self.table("documents"))
