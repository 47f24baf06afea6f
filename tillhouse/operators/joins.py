"""Skew-tolerant joins between a large DataFrame and a lookup table of unknown size."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import filesystem

# Hot keys are salted into splits, with roughly this many splits per shuffle partition.
_SPLITS_PER_PARTITION = 4
_MIN_SPLITS = 256
_PROBE_FRACTION = 0.01
_UNHASHABLE_TYPE_PATTERN = r"\b(map|variant)\b"
# Size of the single-hash Bloom filter used when the table is too large to broadcast.
_SIEVE_BITS = 1 << 25


class Lookup:
    """A lookup table for null-safe joins on `keys`, materialized and sized once.

    If the table fits within `broadcast_bytes` (default: the session's threshold), it is broadcast
    and the input rows are not shuffled. Otherwise, each hot key is salted in proportion to its row
    share and null keys are spread across all tasks; `hint` optionally sets that join's strategy.
    `weight` optionally names a column holding the row count per key, which avoids the sampling
    pass that detects hot keys.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        broadcast_bytes: int | None = None,
        hint: str | None = None,
    ):
        spark = table.sparkSession
        self._keys = list(keys)
        self._weight = weight
        self._hint = hint
        self._folder = scratch.create_scratch_folder(spark)
        self.table = scratch.materialize(table, self._folder)
        threshold = broadcast_bytes or _get_broadcast_threshold(spark)
        self._is_small = filesystem.get_folder_size(spark, self._folder) <= threshold

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the table; `how` is inner, left, semi or anti."""
        if self._is_small:
            return _null_safe_join(rows, self.table, self._keys, how, broadcast=True)

        split_count = _get_split_count(rows.sparkSession)
        hot_keys = self._hot_keys(rows, split_count)
        # Lookup rows with a null key are replicated to every split. The number of partially null
        # keys is unbounded, so treat them as null only when their frequency is not sampled.
        null_checks = (f"`{key}` IS NULL" for key in self._keys)
        is_null = (" OR " if self._weight else " AND ").join(null_checks)
        salt_count = F.expr(f"if({is_null}, {split_count}, coalesce(_salts, 1))")

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = _null_safe_join(df, hot_keys, self._keys, "left", broadcast=True)
            return joined.withColumn("_salt", salt).drop("_salts")

        # Each input row gets one salt, and lookup rows are replicated for every salt. Hashing the
        # row values with the partition id spreads duplicates and keeps task retries deterministic.
        hashable_columns = [
            name
            for name, dtype in rows.dtypes
            if not re.search(_UNHASHABLE_TYPE_PATTERN, dtype)
        ]
        salted = add_salt(
            rows, F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), salt_count)
        )
        replicated = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        if self._hint:
            replicated = replicated.hint(self._hint)
        return _null_safe_join(salted, replicated, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def sieve(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches without shuffling them.

        Rows with equal keys go to the same output. Key types must match the lookup table's.
        """
        if self._is_small:
            return self.join(rows, "semi"), self.join(rows, "anti")
        keys = ", ".join(f"`{key}`" for key in self._keys)
        bit_index = f"pmod(xxhash64({keys}), {_SIEVE_BITS})"
        word_index = F.expr(f"{bit_index} DIV 64")
        bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
        bitmap = self.table.groupBy(word_index.alias("_word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
        joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        is_set = F.expr(f"(coalesce(_bits, 0L) & {bit_mask}) != 0")
        return tuple(
            joined.filter(condition).drop(*bitmap.columns)
            for condition in (is_set, ~is_set)
        )

    def unmatched(
        self,
        rows: DataFrame,
        after_shuffle: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Anti join `rows` to the table without shuffling the definite non-matches from `sieve`.

        Possible matches go through an exact anti join, whose result is passed to `after_shuffle`.
        """
        candidates, non_matches = self.sieve(rows)
        if self._is_small:
            return non_matches
        return non_matches.unionByName(after_shuffle(self.join(candidates, "anti")))

    def _hot_keys(self, rows: DataFrame, split_count: int) -> DataFrame:
        """Return salt counts for keys larger than one split; fewer than `split_count` can qualify."""
        if self._weight:
            key_counts = self.table.select(
                *self._keys, F.col(self._weight).alias("_rows")
            )
        else:
            sample = rows.select(*self._keys).sample(fraction=_PROBE_FRACTION, seed=0)
            key_counts = sample.groupBy(*self._keys).agg(F.count("*").alias("_rows"))
        share = F.try_divide("_rows", key_counts.agg(F.sum("_rows")).scalar())
        hot_keys = key_counts.withColumn(
            "_salts", F.ceil(share * split_count).cast("int")
        ).filter("_salts > 1")
        deduplicated = hot_keys.groupBy(*self._keys).agg(
            F.max("_salts").alias("_salts")
        )
        return scratch.materialize(deduplicated, self._folder)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join `rows` to `table` through a single-use `Lookup`."""
    return Lookup(table, keys, weight).join(rows, how)


def _null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast: bool = False,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    right = right.withColumnsRenamed(aliases)
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(F.broadcast(right) if broadcast else right, condition, how)
    return joined.drop(*aliases.values())


def _get_split_count(spark: SparkSession) -> int:
    return max(_SPLITS_PER_PARTITION * get_shuffle_partitions(spark), _MIN_SPLITS)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
