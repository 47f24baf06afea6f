"""Near-duplicate detection for embeddings, using multi-pass sorted-neighborhood search.

Each pass sorts the vectors by the concatenated sign bits of random projections (`projections`) and
compares each vector with a window of its successors. If a run of vectors with the same prefix is
longer than the window, the window extends to the end of the run, so dense clusters lose no links
to the window size. The pass count follows from the allowed miss rate for a pair at the threshold.

The leading bits partition each pass into segments of a few runs, which tasks sort independently.
An oversized segment is split into blocks, with one task per block pair. Passes shuffle 32-byte
signatures; a full vector is sent only to tasks where it has a candidate to verify. A pair is
counted in the first pass that puts both vectors in the same run, so passes are combined without
materializing pairs. The exceptions are the rare cross-run pairs (`is_stray`) that only the window
finds. Identical vectors are deduplicated before the search.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm.groups import with_component_leader
from tillhouse.llm.projections import TRAILING_SIGNS, SearchPasses, SearchConfig
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import join_lookup
from tillhouse.workers import Batches, map_batches

# Spark orders NaN above infinity, so one comparison rules out both.
_IS_COMPARABLE = """coalesce(
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0),
    false)"""
_SEGMENT_KEY = ["pass", "label", "dimensions", "segment"]
# Number of bits at the end of the prefix that distinguish the runs within a segment.
_SIGNS_WITHIN_SEGMENT = 2
_CANDIDATE_SCHEMA = (
    "task string, pass int, node bigint, signature binary, side int, place int, end int"
)
_LINK_SCHEMA = "node bigint, root bigint, partners bigint, is_stray boolean"


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group rows of (`vec_id`, `embedding`, `label`) into connected components of near duplicates.

    Vectors with the same label and dimension are linked if their cosine similarity, in double
    precision, is at least the threshold. For each row, returns `vec_id`, `n_links` (the number of
    other rows linked directly), `component_id` (the lowest id in the component) and `kept` (true
    for the row with that id).

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows link to each other. `component_id` is null only if the
    component has no non-null id.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    comparable = vectors.filter(_IS_COMPARABLE)
    distinct_vectors = scratch.materialize(
        comparable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    passes = SearchPasses(
        config,
        distinct_vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0,
    )
    verified = scratch.materialize(
        _verify_candidates(
            _find_candidates(distinct_vectors, passes), distinct_vectors, passes
        )
    )
    links = verified.filter("NOT is_stray").union(
        verified.filter("is_stray").distinct()
    )

    neighbor_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    node_results = (
        with_component_leader(
            distinct_vectors.select("node", "first", "copies"),
            verified.select("node", "root"),
        )
        .join(neighbor_counts, "node", "left")
        .withColumn("n_links", F.expr("coalesce(partners, 0) + copies - 1"))
        .withColumnRenamed("leader", "component_id")
    )
    unique_rows = node_results.filter("copies = 1").selectExpr(
        "first AS vec_id", "n_links", "component_id"
    )
    duplicate_nodes = node_results.join(
        distinct_vectors.filter("copies > 1").select("node", "label", "embedding"),
        "node",
    )
    duplicate_rows = join_lookup(
        comparable, duplicate_nodes, ["label", "embedding"], weight="copies"
    )
    invalid_rows = vectors.filter(f"NOT {_IS_COMPARABLE}").selectExpr(
        "vec_id", "0L", "vec_id AS own_id"
    )
    result = unique_rows.union(duplicate_rows.select(*unique_rows.columns)).union(
        invalid_rows
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _compute_signatures(distinct_vectors: DataFrame, passes: SearchPasses) -> DataFrame:
    """Return each vector's `node`, `label`, `dimensions`, `signature` and per-pass sort `keys`."""
    vectors = distinct_vectors.select(
        "node", "label", F.size("embedding").alias("dimensions"), "embedding"
    )

    def add_signatures(batches: Batches) -> Batches:
        for batch in batches:
            for dimensions in batch["dimensions"].unique().to_pylist():
                same_dim_batch = batch.filter(pc.equal(batch["dimensions"], dimensions))
                signatures = passes.signatures(
                    _unit_vectors(same_dim_batch["embedding"])
                )
                yield (
                    same_dim_batch.drop_columns("embedding")
                    .append_column("signature", pa.array(map(bytes, signatures)))
                    .append_column("keys", pa.array(list(passes.keys(signatures))))
                )

    added_columns = ("binary(NULL) AS signature", "CAST(NULL AS array<bigint>) AS keys")
    schema = vectors.drop("embedding").selectExpr("*", *added_columns).schema
    return scratch.materialize(map_batches(vectors, add_signatures, schema))


def _assign_to_tasks(signatures: DataFrame, block_size: int) -> DataFrame:
    """Replicate each signature to its tasks, keyed by segment and block pair (`earlier`, `later`).

    `side` is -1 in the earlier block, 1 in the later one, and 0 if a block is paired with itself.
    """
    entries = signatures.select("*", F.posexplode("keys").alias("pass", "key")).drop(
        "keys"
    )
    segment = F.shiftright("key", TRAILING_SIGNS + _SIGNS_WITHIN_SEGMENT)
    entries = entries.withColumn("segment", segment)
    oversized_segments = (
        entries.groupBy(*_SEGMENT_KEY).count().filter(F.col("count") > block_size)
    )
    return (
        join_lookup(entries, oversized_segments, _SEGMENT_KEY, "left", weight="count")
        .withColumn("blocks", F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("signature", "node"), "blocks"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            *_SEGMENT_KEY,
            "least(own, other) AS earlier",
            "greatest(own, other) AS later",
            "int(sign(own - other)) AS side",
            *("key", "node", "signature"),
        )
    )


def _find_candidates(distinct_vectors: DataFrame, passes: SearchPasses) -> DataFrame:
    """Return each `task`'s candidate nodes, with their sort position (`place`) and window `end`."""

    def select_candidates(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key", "ascending"), ("signature", "ascending")])
        pass_index, earlier, later = (
            group[name][0].as_py() for name in ("pass", "earlier", "later")
        )
        window_ends = passes.window_ends(group["key"].to_numpy()).astype(np.int32)
        has_candidate = np.zeros(len(group), bool)
        sides = group["side"].to_numpy()
        for left, right, _ in passes.candidates(
            pass_index, _signatures(group), window_ends, sides
        ):
            has_candidate[left] = has_candidate[right] = True
        positions = np.flatnonzero(has_candidate).astype(np.int32)
        # A node belongs to one segment per pass, so the lowest node id identifies the segment.
        task_id = f"{pass_index} {pc.min(group['node'])} {earlier} {later}"
        candidates = group.select(["pass", "node", "signature", "side"]).take(positions)
        return (
            candidates.add_column(0, "task", pa.repeat(task_id, len(positions)))
            .append_column("place", pa.array(positions))
            .append_column("end", pa.array(window_ends[positions]))
        )

    assignments = _assign_to_tasks(
        _compute_signatures(distinct_vectors, passes), passes.search.block
    )
    return assignments.groupBy(*_SEGMENT_KEY, "earlier", "later").applyInArrow(
        select_candidates, _CANDIDATE_SCHEMA
    )


def _verify_candidates(
    candidates: DataFrame, distinct_vectors: DataFrame, passes: SearchPasses
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns one row per task and linked `node`, with its count of new neighbors (`partners`) and a
    `root` it is connected to. A cross-run pair gets two rows instead, which other passes may repeat.
    """

    def verify(group: pa.Table) -> pa.Table:
        return _find_task_links(group.sort_by("place"), passes)

    vectors = distinct_vectors.select("node", "copies", "embedding")
    return (
        candidates.join(vectors, "node")
        .groupBy("task")
        .applyInArrow(verify, _LINK_SCHEMA)
    )


def _find_task_links(group: pa.Table, passes: SearchPasses) -> pa.Table:
    nodes, copies, sides, positions, window_ends = (
        group[name].to_numpy() for name in ("node", "copies", "side", "place", "end")
    )
    unit_vectors = _unit_vectors(group["embedding"])
    neighbor_counts = np.zeros(len(nodes), np.int64)
    spanning_edges = [np.empty((2, 0), np.int64)]
    cross_run_edges = [np.empty((2, 0), np.int64)]
    for left, right, is_cross_run in passes.candidates(
        group["pass"][0].as_py(),
        _signatures(group),
        np.searchsorted(positions, window_ends),
        sides,
    ):
        start = left[0]
        similarities = (
            unit_vectors[start : left[-1] + 1] @ unit_vectors[start : right.max() + 1].T
        )
        is_link = similarities[left - start, right - start] >= passes.search.threshold
        pairs = np.stack([left, right])
        cross_run_pairs = pairs[:, is_link & is_cross_run]
        same_run_pairs = pairs[:, is_link & ~is_cross_run]
        cross_run_edges += [cross_run_pairs, cross_run_pairs[::-1]]
        np.add.at(
            neighbor_counts,
            same_run_pairs.ravel(),
            copies[same_run_pairs[::-1].ravel()],
        )
        spanning_edges.append(np.stack(find_component_roots(*same_run_pairs)))

    linked, roots = find_component_roots(*np.hstack(spanning_edges))
    cross_run_src, cross_run_dst = np.hstack(cross_run_edges)
    return pa.table(
        {
            "node": nodes[np.append(linked, cross_run_src)],
            "root": nodes[np.append(roots, cross_run_dst)],
            "partners": np.append(neighbor_counts[linked], copies[cross_run_dst]),
            "is_stray": np.repeat([False, True], [len(linked), len(cross_run_src)]),
        }
    )


def _signatures(group: pa.Table) -> np.ndarray:
    buffer = b"".join(group["signature"].to_numpy())
    return np.frombuffer(buffer, np.uint8).reshape(len(group), -1)


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
