"""The directory of an extendible hash table (Fagin et al., 1979), built with DataFrames only.

A bucket holds the keys that share a bit prefix. An overfull bucket splits on the next bit, leaving
the others unchanged. The directory has one slot per prefix, so it doubles whenever a split
increases the global depth, and a bucket with a lower local depth spans several slots.

A bucket's id is its prefix after a leading 1: the root is 1, and `n` splits into `2n` and
`2n + 1`. The directory is stored in 12-bit tiers so that one very deep split does not double all
of it. Building each tier takes one pass over the keys that are still in overfull buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.joins import Lookup

# Broadcast tiers up to this stored size, which is about eight million slots.
BROADCAST_BYTES = 64 << 20

_KEY_BITS = 62
_TIER_BITS = 12


def hash_key(*values: Column | str) -> Column:
    """Return a row's hash key: a leading 1 followed by 62 hash bits."""
    hash_bits = F.shiftrightunsigned(F.xxhash64(*values), 64 - _KEY_BITS)
    return hash_bits.bitwiseOR(F.lit(1 << _KEY_BITS)).alias("key")


def bucket_depth(bucket: Column | str) -> Column:
    """Return a bucket's local depth: the length of the bit prefix that its keys share."""
    return F.length(F.bin(bucket)) - 1


class Directory:
    """Map hash keys to buckets, given a materialized table of `key` and `bytes` (keys may repeat).

    Every bucket holds either at most `capacity` bytes or a single key.
    """

    def __init__(self, loads: DataFrame, capacity: int):
        self._tiers: dict[int, Lookup] = {}
        for start_depth in range(0, _KEY_BITS, _TIER_BITS):
            end_depth = min(start_depth + _TIER_BITS, _KEY_BITS)
            slots = scratch.materialize(
                _split_buckets(loads, start_depth, end_depth, capacity)
            )
            depth, overfull_count = slots.agg(
                F.max(bucket_depth("bucket")), F.count_if(F.col("bucket").isNull())
            ).first()
            if depth is not None:
                assigned_slots = slots.filter("bucket IS NOT NULL")
                tier = assigned_slots.withColumn(
                    "slot", F.shiftright("slot", end_depth - depth)
                ).distinct()
                self._tiers[depth] = _slot_lookup(tier)
            if not overfull_count:
                break
            overfull_slots = _slot_lookup(slots.filter("bucket IS NULL"))
            loads = overfull_slots.join(
                loads.withColumn("slot", _slot(end_depth)), "semi"
            )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a `bucket` column. Every `key` must be one that the directory was built from."""
        df = df.withColumn("found", F.lit(None).cast("bigint"))
        for depth, tier in self._tiers.items():
            df = tier.join(df.withColumn("slot", _slot(depth)), "left")
            df = df.withColumn("found", F.coalesce("found", "bucket")).drop(
                "slot", "bucket"
            )
        return df.withColumnRenamed("found", "bucket")


def _slot(depth: int) -> Column:
    return F.shiftright("key", _KEY_BITS - depth)


def _slot_lookup(slots: DataFrame) -> Lookup:
    return Lookup(slots, ["slot"], broadcast_bytes=BROADCAST_BYTES)


def _split_buckets(
    loads: DataFrame, start_depth: int, end_depth: int, capacity: int
) -> DataFrame:
    """Map each occupied `slot` at `end_depth` to its shallowest `bucket` that fits, or to null."""
    slots = loads.groupBy(_slot(end_depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    prefixes = F.array(
        *(
            F.shiftright("slot", end_depth - depth)
            for depth in range(start_depth, end_depth + 1)
        )
    )
    # A bucket in this tier spans at most 4,096 slots.
    bucket_window = Window.partitionBy("bucket")
    has_single_key = F.min("low").over(bucket_window) == F.max("high").over(
        bucket_window
    )
    fits = (F.sum("bytes").over(bucket_window) <= capacity) | has_single_key
    return (
        slots.withColumn("bucket", F.explode(prefixes))
        .select("slot", F.when(fits, F.col("bucket")).alias("bucket"))
        .groupBy("slot")
        .agg(F.min("bucket").alias("bucket"))
    )
