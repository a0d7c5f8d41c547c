"""Size estimates and limits used to decide whether a table can be broadcast."""

import math
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_SETTING = "spark.termloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_HEAP_PER_BROADCAST = 16

# Expansion factor from the optimiser's estimate (compressed file bytes) to size in a hash table.
_IN_MEMORY_FACTOR = 16
_ROW_OVERHEAD_BYTES = 24
_WORD_BYTES = 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes. The default is reduced for small heaps."""
    if (limit := spark.conf.get(BROADCAST_SETTING, None)) is not None:
        return int(limit)
    return min(
        DEFAULT_BROADCAST_BYTES,
        _min_heap_bytes(spark.sparkContext) // _HEAP_PER_BROADCAST,
    )


@cache
def _min_heap_bytes(context: SparkContext) -> int:
    driver_heap = context._jvm.Runtime.getRuntime().maxMemory()
    jvm_context = context._jsc.sc()
    return (
        driver_heap
        if jvm_context.isLocal()
        else min(driver_heap, jvm_context.executorMemory() << 20)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, total_size: int | None, max_per_task: int
) -> int:
    """Return a task count that uses every core and gives each task at most ``max_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_size or 0) / max_per_task),
    )


def bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which ignores filters and grouping. Runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether file sizes suggest ``df`` fits the broadcast limit. This is only a heuristic."""
    return estimated_bytes(df) * _IN_MEMORY_FACTOR < broadcast_limit(df.sparkSession)


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimiser would broadcast ``df`` without a hint."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def row_bytes(schema: StructType) -> Column:
    """Return an expression estimating a row's size in a hash table, in bytes."""
    field_sizes = (_value_bytes(F.col(field.name), field.dataType) for field in schema)
    return sum(field_sizes, F.lit(_ROW_OVERHEAD_BYTES))


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if not isinstance(data_type, _VARIABLE_WIDTH):
        return _WORD_BYTES
    if isinstance(data_type, StructType):
        return sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if not isinstance(data_type, ArrayType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type.elementType, _VARIABLE_WIDTH):
        payload_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
    else:
        payload_bytes = F.array_size(value) * _WORD_BYTES
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _WORD_BYTES
