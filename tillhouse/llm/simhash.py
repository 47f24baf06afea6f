"""Near-duplicate text detection using SimHash and covering locality-sensitive hashing (LSH).

Each mask of a covering family (Pagh, "Locality-sensitive Hashing without False Negatives", 2016)
defines a hash table in which fingerprints collide if they agree on the masked bits. For any pair
within the distance limit, some mask excludes all differing bits, so there are no false negatives.

Fingerprints are deduplicated before bucketing. A skewed bucket is split by a second covering family
over the bits outside its own mask. This also has no false negatives and leaves about 14 free bits,
capping a bucket at roughly 2**14 fingerprints. Buckets emit spanning edges rather than all pairs.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tillhouse import scratch
from tillhouse.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    filter_and_deduplicate,
    iter_text_chunks,
    text_bytes,
)
from tillhouse.llm.groups import with_component_leader
from tillhouse.operators.components import build_star_edges
from tillhouse.operators.joins import join_lookup
from tillhouse.workers import Batches, map_batches, use_small_batches

_BITS = 64
_SEED = 42
_BUCKET_COLUMNS = ["mask", "masked"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    skew_threshold: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    lowest id in the connected component. `skew_threshold` is the size at which a bucket is split;
    it does not affect the result.

    Null, empty and blank texts have fingerprint 0 and match like any other. Duplicate rows are
    preserved. `component_id` is null only if the component has no non-null id.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, skew_threshold).select(
        F.col("node").alias("fingerprint"),
        "copies",
        F.col("leader.doc_id").alias("component_id"),
    )
    joined = join_lookup(
        fingerprints.drop(*IDENTITY_COLUMNS), clusters, ["fingerprint"], weight="copies"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    skew_threshold: int = 4096,
) -> DataFrame:
    """Keep only the lowest-id row of each `find_near_duplicates` component, with all columns."""
    fingerprints = compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, skew_threshold)
    leaders = (
        clusters.filter("first = leader")
        .selectExpr("leader.*", "true AS kept")
        .drop("doc_id")
    )
    return filter_and_deduplicate(
        docs,
        fingerprints.groupBy(*IDENTITY_COLUMNS)
        .count()
        .join(leaders, IDENTITY_COLUMNS, "left"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize `doc_id`, `IDENTITY_COLUMNS` and the `fingerprint` as a signed integer."""
    texts = docs.select("doc_id", *identity_columns(), text_bytes())

    def hash_texts(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                compute_fingerprint(text.as_py(), shingle_words)
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, "int64")
            )

    schema = (
        texts.drop("text").withColumn("fingerprint", F.lit(None).cast("bigint")).schema
    )
    with use_small_batches(docs.sparkSession):
        return scratch.materialize(map_batches(texts, hash_texts, schema))


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash: bits set in over half of the lowercased shingles' XXH64 hashes."""
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        digests = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bits = np.unpackbits(digests).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build masks such that at least one excludes any `max_distance` bits outside `base_mask`.

    Each free bit is assigned a non-zero vector of `max_distance + 1` bits. Each such vector defines
    a mask: the bits whose vectors have an odd dot product with it. With fewer vectors than
    dimensions, some non-zero vector is always orthogonal to all of them.
    """
    vectors = range(1, 2 << max_distance)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    bit_codes = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        base_mask
        | sum(1 << bit for bit, code in bit_codes if (code & vector).bit_count() % 2)
        for vector in vectors
    ]


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles chunk by chunk. A non-blank text under `size` words yields one."""
    words, word_count = [], 0
    for chunk in iter_text_chunks(text):
        chunk_words = chunk.lower().split()
        word_count += len(chunk_words)
        words = words[max(0, len(words) - size + 1) :] + chunk_words
        yield map(b" ".join, zip(*(words[i:] for i in range(size))))
    if 0 < word_count < size:
        yield iter([b" ".join(words)])


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Return each fingerprint (`node`) with its `copies`, `first` row and component `leader`."""
    nodes = scratch.materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*IDENTITY_COLUMNS, "doc_id")).alias("first"),
        )
    )
    bucketed = _assign_buckets(nodes.select("node"), max_distance, skew_threshold)

    def find_bucket_edges(batches: Batches) -> Batches:
        for batch_nodes, bucket_ids in _align_batches_to_buckets(batches):
            yield _find_spanning_edges(batch_nodes, bucket_ids, max_distance)

    sorted_buckets = bucketed.repartition(*_BUCKET_COLUMNS).sortWithinPartitions(
        "masked", "mask"
    )
    return with_component_leader(
        nodes,
        map_batches(sorted_buckets, find_bucket_edges, "node bigint, root bigint"),
    )


def _assign_buckets(
    nodes: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Return `node`, `mask` and `masked` for each fingerprint in each LSH table."""

    def apply_masks(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("node", F.explode(masks).alias("mask"))
        return exploded.withColumn("masked", F.expr("node & mask"))

    coarse_masks = build_covering_masks(max_distance)
    bucketed = apply_masks(nodes, _to_signed_array(coarse_masks))
    skewed = (
        bucketed.groupBy(*_BUCKET_COLUMNS)
        .count()
        .filter(F.col("count") >= skew_threshold)
    )
    flagged = join_lookup(bucketed, skewed, _BUCKET_COLUMNS, "left", weight="count")
    families = F.array(
        *(
            _to_signed_array(build_covering_masks(max_distance, mask))
            for mask in coarse_masks
        )
    )
    fine_masks = F.element_at(
        families,
        F.array_position(_to_signed_array(coarse_masks), F.col("mask")).cast("int"),
    )
    return apply_masks(
        flagged, F.when(F.col("count").isNull(), F.array("mask")).otherwise(fine_masks)
    )


def _to_signed_array(masks: list[int]) -> Column:
    values = np.array(masks, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _align_batches_to_buckets(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows at bucket boundaries, yielding fingerprints and their bucket ids."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        bucket_ids = np.append(
            0, np.cumsum((rows[1:, 1:] != rows[1:, :-1]).any(axis=0))
        )
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield rows[0, :last_bucket_start], bucket_ids[:last_bucket_start]
        carryover = rows[:, last_bucket_start:]
    yield carryover[0], np.zeros(carryover.shape[1], np.int64)


def _find_spanning_edges(
    nodes: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return edges that connect all near-duplicate fingerprints within each bucket."""
    bits = nodes.view(np.uint64)
    indices = np.arange(len(nodes))
    remaining_in_bucket = np.searchsorted(bucket_ids, bucket_ids, "right") - indices - 1
    left = [indices[:0]]
    right = [indices[:0]]
    offset = 1
    while len(indices := indices[remaining_in_bucket[indices] >= offset]):
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        left.append(matches)
        right.append(matches + offset)
        offset += 1
    return build_star_edges(nodes[np.concatenate(left)], nodes[np.concatenate(right)])
