"""Materialise intermediate results in shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from termloom.errors import TermloomError
from termloom.plans.sizes import is_small
from termloom.sources import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, defaulting to the warehouse in local mode."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if checkpoint_dir is None:
            if context.master.partition("[")[0] != "local":
                raise TermloomError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder all executors share"
                )
            checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


@cache
def _get_run_dir(parent: str) -> str:
    run_dir = f"{parent}/termloom-{uuid.uuid4().hex}"
    storage.make_temporary_folder(SparkSession.active(), run_dir)
    return run_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in a temporary directory that is deleted when the application exits."""
    base_dir = _step_dir.get() or _get_run_dir(get_checkpoint_dir(spark))
    return f"{base_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and truncate their lineage, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a temporary Parquet table and read it back.

    Prefer this to :func:`checkpoint` for large results with several consumers: they benefit from
    column pruning, and the optimiser sees the actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_sequentially(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in sequence, materialising each result with :func:`stage`.

    A step's output and any intermediate data it staged are deleted once the next output is written,
    so at most two versions of the data are stored at a time, regardless of the number of steps.
    """
    spark, previous_dir = rows.sparkSession, None
    for step in steps:
        current_dir = new_scratch_path(spark, "step")
        token = _step_dir.set(current_dir)
        try:
            rows = stage(step(rows))
        finally:
            _step_dir.reset(token)
        if previous_dir:
            storage.remove_own_folder(spark, previous_dir)
        previous_dir = current_dir
    return rows


def stage_unless_small(rows: DataFrame) -> DataFrame:
    """Apply :func:`stage` unless ``rows`` is small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else stage(rows)
