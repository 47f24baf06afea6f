"""Write a corpus as size-limited JSON Lines shards using extendible hashing of document ids.

A document's shard is determined by its id and the hash directory (`extendible`), so shards are
random samples of the corpus. As the corpus grows, only shards that exceed the limit split in two,
and all other documents keep their shard. The exception is a skewed id whose rows overflow a shard:
each of its rows, including duplicates, is hashed separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import scratch
from tillhouse.llm.extendible import Directory, bucket_depth, hash_key
from tillhouse.operators.joins import Lookup

_COPY_BATCH_SIZE = 4096
_WRITE_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def write_shards(
    docs: DataFrame,
    folder: str,
    max_bytes: int = 256 << 20,
    compression: str = "gzip",
    seed: int = 0,
) -> None:
    """Write all rows and columns of `docs` to a new `folder`, one file per `shard=<number>`.

    Each shard is sorted by hash and holds at most `max_bytes` before compression, even with
    duplicate ids or rows. Only a single oversized row can exceed the limit, in its own shard.
    Rows with a null id are hashed by content. Null fields are omitted from the JSON, and an
    empty input produces no shards.
    """
    records = docs.select("doc_id", F.to_json(F.struct("*")).alias("line"))
    fallback_key = F.when(F.col("doc_id").isNull(), F.col("line"))
    lines = records.select(hash_key(F.lit(seed), "doc_id", fallback_key), "line")

    lines, sizes = _salt_skewed_keys(lines, max_bytes)
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    sharded = (
        Directory(sizes, max_bytes)
        .with_bucket(lines)
        .withColumnRenamed("bucket", "shard")
    )
    # Use more partitions than shards so that few tasks write more than one shard.
    num_partitions = 1 + 4 * total_bytes // max_bytes
    (
        sharded.repartition(num_partitions, "shard")
        .sortWithinPartitions("shard", "key", "line")
        .select("line", "shard")
        .write.options(compression=compression, **_WRITE_OPTIONS)
        .partitionBy("shard")
        .text(folder)
    )


def read_shards(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read each line as its `shard`, shard `depth`, size in `bytes` and parsed `document`."""
    lines = spark.read.schema("line string, shard string").text(folder)
    return lines.withColumn("shard", F.col("shard").cast("bigint")).select(
        "shard",
        bucket_depth("shard").alias("depth"),
        _line_bytes(),
        F.from_json("line", schema).alias("document"),
    )


def _salt_skewed_keys(lines: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Salt keys whose rows together overflow a shard, and return the lines and their byte sizes."""
    sizes = scratch.materialize(lines.select("key", _line_bytes()))
    key_stats = sizes.groupBy("key").agg(
        F.sum("bytes").alias("total"), F.count("*").alias("rows")
    )
    skewed = Lookup(
        key_stats.filter(f"total > {max_bytes} AND rows > 1"), ["key"], weight="rows"
    )
    if skewed.table.isEmpty():
        return lines, sizes

    # Count and re-expand duplicate rows to number them without shuffling them all to one task.
    last_copy_expr = f"least(start + {_COPY_BATCH_SIZE}, count) - 1"
    copy_batches = scratch.materialize(
        skewed.join(lines, "semi")
        .groupBy("key", "line")
        .count()
        .selectExpr(
            "*", f"explode(sequence(0, count - 1, {_COPY_BATCH_SIZE})) AS start"
        )
    )
    skewed_bytes = skewed.table.agg(F.sum("total")).first()[0]
    salted = (
        copy_batches.repartition(1 + skewed_bytes // max_bytes, "line", "start")
        .selectExpr(
            "key", "line", f"explode(sequence(start, {last_copy_expr})) AS copy"
        )
        .select(hash_key("key", "line", "copy"), "line")
    )
    salted_sizes = skewed.join(sizes, "anti").union(salted.select("key", _line_bytes()))
    return skewed.join(lines, "anti").union(salted), scratch.materialize(salted_sizes)


def _line_bytes() -> Column:
    return (F.octet_length("line").cast("bigint") + 1).alias("bytes")
