"""Reader for a corpus stored as a directory tree, with one file per article.

Spark's file readers collect every path on the driver, and skip or decompress files based on their
names. To avoid this, the tree is listed into a DataFrame and tasks read the file bytes directly.
"""

import logging
import math
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.paths import is_hidden
from termloom.functions.text import lines_of
from termloom.plans.scratch import checkpoint
from termloom.plans.sizes import bytes_per_task
from termloom.sources import storage
from termloom.sources.listing import THREADS_PER_TASK, can_list, list_files

log = logging.getLogger(__name__)

_LARGEST_PIECE = 4 * 1024 * 1024
_OPENING_COST_BYTES = 16 * 1024
_LOOKAHEAD_BYTES = 64 * 1024
_LINE_BREAK = re.compile(rb"\r\n?|\n")

# File extensions that Spark's text reader decompresses.
_COMPRESSED = r"\.(?i:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def read_corpus(spark: SparkSession, root: str, decompress: bool = False) -> DataFrame:
    """Recursively read the files under ``root`` as one ``(path, line_no, text)`` row per line.

    Files and directories whose name starts with an underscore or a dot are skipped. All others are
    read as is, regardless of name, unless ``decompress`` is set, in which case Spark lists and
    decompresses files such as ``*.gz``. An unreadable file fails the job. ``path`` is relative to
    ``root``. A file's parent directory is its category, so files directly in ``root`` are prefixed
    with the name of ``root``. ``line_no`` starts at 1 and has gaps between chunks of a large file.

    File systems that Arrow cannot open fall back to Spark's readers, which skip names ending in
    ``._COPYING_`` and drop the byte order mark of a large file.

    Opening millions of small files is slow, so load a large tree once and save it as a table.
    """
    uri = storage.get_uri(spark, root)
    is_compressed = F.col("path").rlike(_COMPRESSED)
    if can_list(spark, uri):
        should_decompress = (
            is_compressed & decompress & ~F.col("path").contains("._COPYING_/")
        )
        lines = _split_chunks_into_lines(
            _read_file_chunks(list_files(spark, uri).filter(~should_decompress), uri)
        )
        if decompress:
            lines = lines.union(_read_with_text_reader(spark, root, should_decompress))
    else:
        log.warning(
            "the executors cannot list %s, so it is left to Spark's readers", root
        )
        use_text_reader = F.when(is_compressed, decompress).otherwise(
            F.col("size") > _get_chunk_size(spark)
        )
        lines = _split_chunks_into_lines(
            _scan(spark, root, "binaryFile").filter(~use_text_reader)
        )
        lines = lines.union(_read_with_text_reader(spark, root, use_text_reader))

    root_name = storage.get_absolute_path(spark, root).rpartition("/")[2]
    path_prefix = F.when(F.col("path").contains("/"), "").otherwise(f"{root_name}/")
    return lines.withColumn("path", F.concat(path_prefix, "path"))


def _get_chunk_size(spark: SparkSession) -> int:
    return min(_LARGEST_PIECE, bytes_per_task(spark))


def _read_file_chunks(files: DataFrame, uri: str) -> DataFrame:
    """Read files as line-aligned ``(path, start, content)`` chunks, balanced across tasks."""
    spark = files.sparkSession
    chunk_size = _get_chunk_size(files.sparkSession)
    cost_bytes = files.agg(F.sum(F.col("size") + _OPENING_COST_BYTES)).first()[0] or 0
    n_tasks = max(
        math.ceil(cost_bytes / bytes_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    start_offsets = F.expr(f"explode(sequence(0L, size - 1, {chunk_size}))")
    chunks = files.filter("size > 0").withColumn("start", start_offsets)
    chunks = checkpoint(chunks.repartition(n_tasks, "path", "start"))
    return chunks.mapInArrow(
        partial(_read_chunk_batches, uri, chunk_size),
        "path string, start long, content binary",
    )


def _read_chunk_batches(
    uri: str, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)

    def read_chunk(chunk: dict) -> bytes:
        with file_system.open_input_file(f"{root}/{chunk['path']}") as file:
            return read_lines_in_range(
                file, chunk["start"], chunk["start"] + step, chunk["size"]
            )

    with ThreadPoolExecutor(THREADS_PER_TASK) as pool:
        for chunks in (
            sub_batch for batch in batches for sub_batch in _split_batch_by_size(batch)
        ):
            contents = pa.array(pool.map(read_chunk, chunks.to_pylist()), pa.binary())
            yield chunks.drop_columns("size").append_column("content", contents)


def _split_batch_by_size(chunks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of chunks into consecutive slices with a few megabytes of content each."""
    start = batch_bytes = 0
    for end, size in enumerate(chunks["size"].to_pylist(), 1):
        batch_bytes += size
        if batch_bytes >= _LARGEST_PIECE or end == len(chunks):
            yield chunks[start:end]
            start, batch_bytes = end, 0


def read_lines_in_range(file: pa.NativeFile, start: int, end: int, size: int) -> bytes:
    """Read the complete lines that begin in ``[start, end)`` from a file of ``size`` bytes."""
    aligned_start = _find_next_line_start(file, start, min(end, size))
    if aligned_start == min(end, size):
        return b""
    return file.read_at(
        _find_next_line_start(file, end, size) - aligned_start, aligned_start
    )


def _find_next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    if not 0 < offset < limit:
        return min(offset, limit)
    for position in range(offset - 1, limit, _LOOKAHEAD_BYTES):
        # Read one extra byte to detect a CRLF that spans the buffer boundary.
        match = _LINE_BREAK.search(file.read_at(_LOOKAHEAD_BYTES + 1, position))
        if match and match.start() < _LOOKAHEAD_BYTES:
            return min(position + match.end(), limit)
    return limit


def _split_chunks_into_lines(chunks: DataFrame) -> DataFrame:
    lines = F.posexplode(lines_of(F.col("content").cast("string"))).alias(
        "place", "text"
    )
    return _add_line_numbers(chunks.select("path", "start", lines), F.col("place") + 1)


def _add_line_numbers(lines: DataFrame, chunk_line_no: Column) -> DataFrame:
    max_preceding_lines = F.expr("if(start = 0, 0, start + 1)")
    return lines.select(
        "path", (max_preceding_lines + chunk_line_no).alias("line_no"), "text"
    )


def _scan(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Scan non-hidden files with a Spark reader, adding ``path``, ``size`` and ``start``."""
    depth = storage.get_absolute_path(spark, root).rstrip("/").count("/")
    root_prefix_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
    relative_path = F.regexp_replace("_metadata.file_path", root_prefix_pattern, "")
    columns = {
        "path": F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))),
        "size": F.col("_metadata.file_size"),
        "start": F.col("_metadata.file_block_start"),
    }
    files = spark.read.load(storage.literal(root), source, recursiveFileLookup=True)
    return files.withColumns(columns).filter(~is_hidden("path"))


def _read_with_text_reader(
    spark: SparkSession, root: str, is_wanted: Column
) -> DataFrame:
    """Read with Spark's text reader. The shuffle for ``line_no`` is optimized away if unused."""
    lines = (
        _scan(spark, root, "text").filter(is_wanted).withColumnRenamed("value", "text")
    )
    lines = lines.withColumn("place", F.monotonically_increasing_id())
    split_window = Window.partitionBy("path", "start").orderBy("place")
    return _add_line_numbers(lines, F.row_number().over(split_window))
