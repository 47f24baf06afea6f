"""Exact text deduplication that ignores whitespace, using an extendible hash index.

1. Build the directory (`extendible`) from the total bytes per hash key.
2. Assign each bucket, which is a range of keys, to one task. The task chains the entries of a key
   by comparing their bytes, so hash collisions never merge different texts, and writes its part
   of the index to shared storage.
3. A hot key that exceeds the bucket capacity cannot be split on further bits. Spread it over
   overflow pages that are processed independently, then merge the results by comparing only one
   representative text per page and chain entry.

Uses only built-in DataFrame functions and shuffles the texts once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm.documents import (
    IDENTITY_COLUMNS,
    WHITESPACE_CHARS,
    identity_columns,
    filter_and_deduplicate,
    text_or_empty,
)
from tillhouse.llm.extendible import BROADCAST_BYTES, Directory, hash_key
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.session import get_shuffle_partitions

# Per-entry overhead, excluding the text.
_ENTRY_BYTES = 64
_BUCKETS_PER_TASK = 4
_SMALLEST_BUCKET = 4096

_CHAIN_ENTRY_KEY = ["key", "page", "link"]


def find_exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = 16 << 20,
    key: Callable[[str], Column] = hash_key,
) -> DataFrame:
    """Assign each row of `docs` to a group of texts that are equal ignoring ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by lowest id. Returns
    `doc_id`, `keep_id` (the id of the kept row), `group_size`, `kept`, `text_sha256` (of the text
    without whitespace) and `IDENTITY_COLUMNS`. `key` hashes a column in the format of `hash_key`.

    Null text is treated as empty and null ids rank last in ties. Duplicate rows are all counted,
    and exactly one row per group is `kept`.
    """
    entries = docs.select(
        "doc_id",
        *identity_columns(),
        F.length(text_or_empty()).alias("chars"),
        F.regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", "")
        .cast("binary")
        .alias("content"),
    ).withColumn("key", key("content"))

    entry_bytes = F.octet_length("content").cast("bigint") + _ENTRY_BYTES
    key_sizes = scratch.materialize(
        entries.groupBy("key").agg(F.sum(entry_bytes).alias("bytes"))
    )
    total_bytes, max_key_bytes = (
        n or 0 for n in key_sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    )
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        total_bytes // (_BUCKETS_PER_TASK * bucket_bytes),
    )
    capacity = min(
        bucket_bytes,
        max(_SMALLEST_BUCKET, total_bytes // (_BUCKETS_PER_TASK * num_partitions)),
    )

    # Keys stored on overflow pages do not count toward their bucket's size.
    in_bucket_sizes = key_sizes.withColumn(
        "bytes", F.expr(f"if(bytes > {capacity}, 0, bytes)")
    )
    bucketed = _with_page(
        Directory(in_bucket_sizes, capacity).with_bucket(entries), key_sizes, capacity
    )
    index = scratch.materialize(
        _build_hash_chains(bucketed.repartition(num_partitions, "bucket", "page"))
    )
    if max_key_bytes > capacity:
        index = _merge_overflow_pages(index)
    return index.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
        *IDENTITY_COLUMNS,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` keeps, with all their columns."""
    aggregations = F.count("*").alias("count"), F.bool_or("kept").alias("kept")
    return filter_and_deduplicate(
        docs, find_exact_duplicates(docs).groupBy(*IDENTITY_COLUMNS).agg(*aggregations)
    )


def _with_page(entries: DataFrame, key_sizes: DataFrame, capacity: int) -> DataFrame:
    """Add `page`: 0 for the primary bucket, or 1 and up for the overflow pages of a hot key."""
    hot_keys = key_sizes.filter(F.col("bytes") > capacity)
    page_counts = hot_keys.select(
        "key", F.ceil(F.col("bytes") / capacity).alias("pages")
    )
    joined = Lookup(page_counts, ["key"], "pages", BROADCAST_BYTES).join(
        entries, "left"
    )
    page = F.pmod(F.xxhash64(F.spark_partition_id(), *IDENTITY_COLUMNS), "pages") + 1
    return joined.withColumn("page", F.coalesce(page, F.lit(0))).drop("pages")


def _build_hash_chains(entries: DataFrame) -> DataFrame:
    """Number the distinct texts within each key and page, and select the row to keep for each."""
    chain_window = Window.partitionBy("key", "bucket", "page").orderBy("content")
    is_representative = (F.col("page") > 0) & (
        F.rank().over(chain_window) == F.row_number().over(chain_window)
    )
    chained = entries.select(
        "bucket",
        "key",
        "page",
        F.dense_rank().over(chain_window).alias("link"),
        "doc_id",
        *IDENTITY_COLUMNS,
        F.struct(
            (-F.col("chars")).alias("brevity"), *IDENTITY_COLUMNS, "page", "doc_id"
        ).alias("claim"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(is_representative, F.col("content")).alias("specimen"),
    )
    rank_window = Window.partitionBy("bucket", *_CHAIN_ENTRY_KEY).orderBy("claim")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = {
        "best": F.first("claim").over(group_window),
        "group_size": F.count("*").over(group_window),
        "kept": F.row_number().over(rank_window) == 1,
    }
    return chained.withColumns(result_columns).drop("claim")


def _merge_overflow_pages(index: DataFrame) -> DataFrame:
    """Merge per-page deduplication results across all overflow pages that contain the same text."""
    representatives = index.filter("specimen IS NOT NULL").select(
        *_CHAIN_ENTRY_KEY, "specimen", "best", "group_size"
    )
    groups = representatives.groupBy("specimen").agg(
        F.min("best").alias("winner"),
        F.sum("group_size").alias("members"),
        F.count("*").alias("pages"),
    )
    group_results = join_lookup(representatives, groups, ["specimen"], weight="pages")
    merged = (
        index.filter("page > 0")
        .join(
            group_results.select(*_CHAIN_ENTRY_KEY, "winner", "members"),
            _CHAIN_ENTRY_KEY,
        )
        .withColumn("kept", F.col("kept") & (F.col("best") == F.col("winner")))
        .withColumns({"best": F.col("winner"), "group_size": F.col("members")})
    )
    return index.filter("page = 0").unionByName(merged.select(*index.columns))
