"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Each task extracts the anchored suffixes of its texts (`anchors`), partitions them into buckets
   by prefix, and sends each bucket a sorted, front-coded run (`suffix_runs`).
2. Each bucket merges its runs with a loser tree, producing its part of the sparse suffix array
   along with the longest common prefix (LCP) lengths of adjacent suffixes.
3. Suffixes that share a prefix are extended to the left to find each duplicate's exact boundaries.

Hashes only select anchors and buckets; all matching compares bytes. Identical suffixes are
deduplicated map-side, and a prefix shared by very many distinct suffixes is spread across buckets,
so neither duplicates nor boilerplate cause task skew.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse import scratch
from tillhouse.llm import suffix_runs
from tillhouse.llm.anchors import Piece, anchored_suffixes, prefix_lengths
from tillhouse.llm.documents import IDENTITY_COLUMNS, identity_columns, text_bytes
from tillhouse.llm.suffix_runs import Entry, common_prefix
from tillhouse.session import changed_settings, get_shuffle_partitions
from tillhouse.workers import Batches, map_batches

# A document's identity, followed by the start and end offsets of a byte range in it.
Span = tuple[int, int, int, int]

_SPAN_COLUMNS = [*IDENTITY_COLUMNS, "start", "end"]
_RUN_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "run": pa.binary(), "settled": pa.binary()}
)
_SUFFIX_BATCH_SIZE = 150_000
_RUNS_AT_ONCE = 512

# Skewed prefix detection only balances the buckets. It never affects the result.
_PROBE_FRACTION = 0.02
_MIN_PROBE_SIZE = 16
_MAX_SKEWED_KEYS = 100_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove from each text every byte covered by a duplicate substring of `length` bytes.

    A substring is a duplicate if it also starts at any other position, in the same document or
    another; all occurrences are removed. Returns one row per row of `docs`: `doc_id`, `n_bytes`,
    `spans` (the maximal removed ranges in order, as byte offsets `start` and `end`) and `kept`
    (the remaining bytes; a span boundary may split a multi-byte character). Each task merges the
    suffixes of about `bucket_bytes` of text.

    Null text is treated as empty, and text shorter than `length` is unchanged. A duplicate row
    counts as a second occurrence of its text. Rows with a null id are treated like any other.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = docs.select("doc_id", *identity_columns(), text_bytes())
    raw_spans = _find_duplicate_spans(texts.drop("doc_id"), length, bucket_bytes)
    with changed_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = scratch.materialize(_merge_overlapping_spans(raw_spans))

    texts_with_spans = texts.join(spans, IDENTITY_COLUMNS, "left").select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.col("text").alias("kept"),
    )
    return map_batches(texts_with_spans, _remove_spans, texts_with_spans.schema)


def _find_duplicate_spans(
    texts: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate substrings."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(get_shuffle_partitions(spark), -(-total_bytes // bucket_bytes))
    skewed_keys = spark.sparkContext.broadcast(
        _find_skewed_keys(texts, length, total_bytes / buckets)
    )

    def sort_runs(batches: Batches) -> Batches:
        suffixes = anchored_suffixes(_pieces(batches), length, skewed_keys.value)
        while rows := _encode_runs(islice(suffixes, _SUFFIX_BATCH_SIZE), buckets):
            yield pa.RecordBatch.from_pylist(rows, _RUN_SCHEMA)

    def merge_runs(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, bucket_rows in groupby(rows, itemgetter("bucket")):
            for spans in _merge_bucket(bucket_rows, length):
                columns = np.asarray(spans, np.int64).reshape(-1, len(_SPAN_COLUMNS)).T
                yield pa.record_batch(list(columns), _SPAN_COLUMNS)

    runs = map_batches(texts, sort_runs, "bucket int, run binary, settled binary")
    span_schema = ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
    return map_batches(runs.repartitionById(buckets, "bucket"), merge_runs, span_schema)


def _find_skewed_keys(
    texts: DataFrame, length: int, bucket_bytes: float
) -> frozenset[int]:
    """Sample the texts to find routing keys whose distinct suffixes would fill half a bucket."""
    sample = scratch.materialize(texts.sample(fraction=_PROBE_FRACTION, seed=0))
    skew_threshold = max(_MIN_PROBE_SIZE, _PROBE_FRACTION * bucket_bytes / length)
    skewed_keys = frozenset()

    def extract_routes(batches: Batches) -> Batches:
        suffixes = anchored_suffixes(_pieces(batches), length, skewed_keys)
        hashed = (
            (route, xxh3_64_intdigest(b + s) >> 1) for route, (s, b, _) in suffixes
        )
        while pairs := set(islice(hashed, _SUFFIX_BATCH_SIZE)):
            yield pa.record_batch(
                list(np.array(list(pairs), np.int64).T), ["route", "content"]
            )

    for _ in prefix_lengths(length)[:-1]:
        routes = map_batches(sample, extract_routes, "route bigint, content bigint")
        counts = (
            routes.distinct()
            .groupBy("route")
            .count()
            .filter(F.col("count") > skew_threshold)
        )
        top_routes = counts.orderBy(F.desc("count")).limit(_MAX_SKEWED_KEYS).collect()
        if not top_routes:
            break
        skewed_keys |= {row.route for row in top_routes}
    return skewed_keys


def _pieces(batches: Batches) -> Iterator[Piece]:
    for batch in batches:
        for id_key, text_hash, text in zip(*batch.columns):
            yield text.as_py(), (id_key.as_py(), text_hash.as_py(), 0)


def _encode_runs(
    suffixes: Iterable[tuple[int, suffix_runs.Suffix]], buckets: int
) -> list[dict]:
    """Encode one sorted run per bucket, plus the spans of any duplicate suffixes."""
    suffixes_by_bucket = defaultdict(list)
    duplicate_spans = set()
    for route, suffix in suffixes:
        suffixes_by_bucket[route % buckets].append(suffix)
    rows = []
    for bucket, bucket_suffixes in suffixes_by_bucket.items():
        run = _deduplicate_entries(
            suffix_runs.sort_run(bucket_suffixes), duplicate_spans
        )
        rows.append({"bucket": bucket, "run": suffix_runs.encode(run)})
    if duplicate_spans:
        # Any bucket can forward these spans. Routing by suffix would skew on frequent substrings.
        spans = np.array(sorted(duplicate_spans), np.int64).tobytes()
        rows.append({"bucket": xxh3_64_intdigest(spans) % buckets, "settled": spans})
    return rows


def _deduplicate_entries(run: Iterable[Entry], settled: set[Span]) -> Iterator[Entry]:
    """Deduplicate entries with identical bytes, adding the span of each occurrence to `settled`."""
    origins = {}
    for entry in run:
        lcp, suffix, context, origin = entry
        if lcp < len(suffix):
            origins = {}
        if context in origins:
            for id_key, text_hash, offset in (origins[context], origin):
                settled.add(
                    (id_key, text_hash, offset - len(context), offset + len(suffix))
                )
        else:
            origins[context] = origin
            yield entry


def _merge_bucket(
    rows: Iterable[dict], length: int
) -> Iterator[list[Span] | np.ndarray]:
    """Yield a bucket's duplicate spans. Large sets of runs are merged and deduplicated in tiers."""

    def decode_and_merge(encoded_runs: Iterable[bytes]) -> Iterator[Entry]:
        return suffix_runs.merge([suffix_runs.decode(run) for run in encoded_runs])

    tiers = defaultdict(list)
    for row in rows:
        if row["settled"]:
            yield np.frombuffer(row["settled"], np.int64).reshape(
                -1, len(_SPAN_COLUMNS)
            )
            continue
        tiers[0].append(row["run"])
        tier = 0
        while len(tiers[tier]) == _RUNS_AT_ONCE:
            duplicate_spans = set()
            run = suffix_runs.encode(
                _deduplicate_entries(decode_and_merge(tiers.pop(tier)), duplicate_spans)
            )
            tier += 1
            tiers[tier].append(run)
            yield list(duplicate_spans)

    min_lcp = prefix_lengths(length)[0]
    group = []
    spans = []
    for entry in decode_and_merge(chain.from_iterable(tiers.values())):
        if entry[0] < min_lcp:
            if len(group) > 1:
                spans += _find_common_prefix_spans(group, length)
            group = []
        group.append(entry)
    yield spans + _find_common_prefix_spans(group, length) if len(group) > 1 else spans


def _find_common_prefix_spans(group: list[Entry], length: int) -> list[Span]:
    """Return the spans where suffixes in `group` match each other for at least `length` bytes.

    The suffixes form nested LCP intervals. All suffixes in an interval share `right_len` bytes to
    the right, so sorting by reversed left context puts each next to its best match at that depth.
    """
    lcps = [entry[0] for entry in group]
    reversed_contexts = [entry[2][::-1] for entry in group]
    extents, intervals = {}, [(0, len(group))]
    while intervals:
        low, high = intervals.pop()
        right_len = min(lcps[low + 1 : high])
        for pair in pairwise(
            sorted(range(low, high), key=reversed_contexts.__getitem__)
        ):
            left_len = common_prefix(
                reversed_contexts[pair[0]], reversed_contexts[pair[1]]
            )
            if left_len + right_len >= length:
                for index in pair:
                    extents[index] = (
                        max(left_len, extents.get(index, (0,))[0]),
                        right_len,
                    )
        boundaries = [
            low,
            *(i for i in range(low + 1, high) if lcps[i] == right_len),
            high,
        ]
        intervals += [
            (start, end) for start, end in pairwise(boundaries) if end - start > 1
        ]

    spans = []
    for index, (left_len, right_len) in extents.items():
        id_key, text_hash, offset = group[index][3]
        spans.append((id_key, text_hash, offset - left_len, offset + right_len))
    return spans


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("opens").over(doc_window))
        .groupBy(*IDENTITY_COLUMNS, "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        cleaned = []
        for spans, text_scalar in zip(batch["spans"].to_pylist(), batch["kept"]):
            text = text_scalar.as_py()
            offsets = [
                0,
                *chain.from_iterable(span.values() for span in spans),
                len(text),
            ]
            cleaned.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        yield batch.drop_columns("kept").append_column(
            "kept", pa.array(cleaned, batch["kept"].type)
        )
