"""Skew-aware joins between a large fact table and a lookup table.

Common terms appear in most documents, and all unlisted documents share one id, so a plain shuffle
on either key would send much of the matrix to one task. :func:`join_lookup` broadcasts the lookup
table if it is small enough. Otherwise it detects hot keys and salts them across several tasks.
Adaptive query execution is not sufficient: it skips skew handling if the next step uses the same key.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from termloom.plans.scratch import checkpoint, checkpoint_with_metrics
from termloom.plans.sizes import (
    broadcast_limit,
    is_auto_broadcastable,
    row_bytes,
    shuffle_partitions,
)

_SALT = "_salt"
_SLOTS_PER_PARTITION = 32
_MEMBERS_PER_TILE = 256


@dataclass(frozen=True)
class LookupTable:
    """A DataFrame with a precomputed broadcast size check, reusable across lookup joins.

    ``fact_counts`` optionally names a column holding the number of fact rows for each join key.
    """

    rows: DataFrame
    fits_broadcast: bool
    fact_counts: str | None = None

    def renamed(self, **new_names: str) -> "LookupTable":
        """Return the table with columns renamed, given as ``old="new"``."""
        return LookupTable(self.rows.withColumnsRenamed(new_names), self.fits_broadcast)


def checkpoint_lookup_table(
    rows: DataFrame, fact_counts: str | None = None
) -> LookupTable:
    """Checkpoint ``rows`` and measure their in-memory size in the same pass.

    File size is not a reliable proxy: sequential ids can compress by a factor of 1,000.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        rows, size=F.sum(row_bytes(rows.schema))
    )
    fits_broadcast = (metrics["size"] or 0) <= broadcast_limit(rows.sparkSession)
    return LookupTable(checkpointed, fits_broadcast, fact_counts)


def join_lookup(
    facts: DataFrame,
    table: DataFrame | LookupTable,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    skewed: bool = True,
) -> DataFrame:
    """Join ``facts`` to the lookup ``table`` on join keys with the same names on both sides.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``match_nulls`` enables null-safe
    equality. The result has the columns of ``facts``, then the non-key columns of ``table``.

    Unless ``table`` provides ``fact_counts``, skew detection scans the keys of ``facts``. Pass
    ``skewed=False`` to skip that scan when the keys cannot be skewed, e.g. when they are unique.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if isinstance(table, DataFrame):
        table = checkpoint_lookup_table(table)
    if table.fits_broadcast:
        use_hash_key = match_nulls or len(keys) > 1 or not _is_integer(facts, keys[0])
        return _join(
            facts, F.broadcast(table.rows), keys, how, match_nulls, use_hash_key
        )

    # Count keys by hash slot to keep the histogram small regardless of key cardinality.
    n_slots = F.lit(shuffle_partitions(facts.sparkSession) * _SLOTS_PER_PARTITION)
    fact_slot, table_slot = (
        F.pmod(_key_hash(side, keys), n_slots) for side in (facts, table.rows)
    )
    skewed_slots = {}
    if table.fact_counts:
        skewed_slots = _find_skewed_slots(
            table.rows.groupBy(table_slot).agg(F.sum(table.fact_counts))
        )
    elif skewed and not facts.isStreaming:
        skewed_slots = _find_skewed_slots(facts.groupBy(fact_slot).count())
    # Force a sort-merge join if Spark would auto-broadcast this table based on its file size.
    lookup_df = (
        table.rows.hint("merge") if is_auto_broadcastable(table.rows) else table.rows
    )
    if not skewed_slots:
        return _join(facts, lookup_df, keys, how, match_nulls)

    # Salt by input partition id: it spreads even duplicate rows and is stable across task retries.
    salted = facts.withColumn(
        _SALT, F.spark_partition_id() % _salt_count(fact_slot, skewed_slots)
    )
    all_salts = F.sequence(F.lit(0), _salt_count(table_slot, skewed_slots) - 1)
    replicated = lookup_df.withColumn(_SALT, F.explode(all_salts))
    return _join(salted, replicated, [*keys, _SALT], how, match_nulls).drop(_SALT)


def self_join_by_bucket(
    rows: DataFrame, bucket: Sequence[str], id_col: str
) -> DataFrame:
    """Self-join on a selective ``bucket`` key, returning structs ``a`` (lower id) and ``b``.

    Single-row buckets are dropped before the join. Large buckets are salted into tiles so that
    pair generation is distributed across tasks.
    """
    bucket_sizes = rows.groupBy(*bucket).count().filter("count > 1")
    tile_counts = bucket_sizes.select(
        *bucket, F.ceil(F.col("count") / _MEMBERS_PER_TILE).alias("_tiles")
    )
    payload = F.struct(*(name for name in rows.columns if name not in bucket))
    candidates = checkpoint(join_lookup(rows, tile_counts, bucket))
    tile_id = F.pmod(F.xxhash64(id_col), "_tiles")
    all_tile_ids = F.explode(F.expr("sequence(0L, _tiles - 1)"))
    left = candidates.select(*bucket, payload.alias("a"), tile_id.alias(_SALT))
    right = candidates.select(*bucket, payload.alias("b"), all_tile_ids.alias(_SALT))
    # Use a fixed partition count: coalescing by input size would ignore the join's fan-out.
    join_keys = [*bucket, _SALT]
    n_partitions = shuffle_partitions(rows.sparkSession)
    pairs = left.repartition(n_partitions, *join_keys).join(
        right.hint("merge"), join_keys
    )
    return pairs.filter(f"a.{id_col} < b.{id_col}").select("a", "b")


def _is_integer(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, IntegralType)


def _key_hash(rows: DataFrame, keys: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``keys`` that is consistent across integer widths."""
    return F.xxhash64(
        *(F.col(key).cast("long") if _is_integer(rows, key) else key for key in keys)
    )


def _find_skewed_slots(counts: DataFrame) -> dict[int, int]:
    """Return salt counts for slots exceeding half the mean rows per partition, largest first."""
    histogram = Counter(dict(counts.collect()))
    threshold = histogram.total() / shuffle_partitions(counts.sparkSession) / 2
    return {
        slot: math.ceil(n / threshold)
        for slot, n in histogram.most_common()
        if n > threshold
    }


def _salt_count(slot: Column, skewed_slots: dict[int, int]) -> Column:
    """Return the number of salt values for a row's slot, or 1 if the slot is not skewed."""
    salt_counts = F.expr(
        f"map({', '.join(f'{slot_id}L, {n_salts}' for slot_id, n_salts in skewed_slots.items())})"
    )
    return F.when(slot.isin(list(skewed_slots)), salt_counts[slot]).otherwise(1)


def _join(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    match_nulls: bool,
    use_hash_key: bool = False,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    table = table.withColumnsRenamed(aliases)
    equality_op = "<=>" if match_nulls else "="
    condition = F.expr(
        " AND ".join(f"`{key}` {equality_op} `{aliases[key]}`" for key in keys)
    )
    if use_hash_key:
        # Broadcast joins probe several times faster on a single long key. Wrapping the exact
        # comparison in bit_count keeps it out of the join key, so it only filters hash collisions.
        hashes_match = _key_hash(facts, keys) == _key_hash(table, aliases.values())
        condition = hashes_match & (F.bit_count(condition) > 0)
    return facts.join(table, condition, how).drop(*aliases.values())
