"""Mix sources to target weights by upsampling and downsampling documents, with DataFrames only.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
floor(rate) times, plus once more with probability equal to the fractional part. The random draw
is a hash of the id, so reruns and task retries are deterministic. No text is shuffled as long as
the table of sources is small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm.documents import WHITESPACE_CHARS, text_or_empty
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_row_number, with_running_totals

# Adds a `weight` column to a table with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 53


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name, defaulting to `others` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(others))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place")
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", F.lit([*map(float, weights)])[index]).drop(
            "place"
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget` times the corpus size to sources in proportion to weight.

    Each source is capped at `max_rate` times its size, and any shortfall is redistributed to the
    others by weight. Sources with a null or non-positive weight are excluded.
    """

    weighting: Weighting
    budget: float = 1.0
    max_rate: float = 2.0
    seed: int = 0


def word_count() -> Column:
    """Return document size as the count of words delimited by ASCII whitespace (0 for null text)."""
    return (
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+"))
        .cast("bigint")
        .alias("size")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample the rows of `docs` (`doc_id`, `text`, `source`) to match the configured mix.

    Null is treated as a separate source, and a source with no words produces no rows. Duplicate
    rows are all counted and get the same draw. Rows with a null id are sampled by their text hash.
    """
    rates = compute_sampling_rates(docs.select("source", word_count()), config)
    rows = docs.select("source", _uniform_draw(config), F.struct("*").alias("row"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _with_copy_count(rows, rates).select("row", copies).select("row.*")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the per-row sampling plan for `mix_sources`, including the rows it drops.

    The columns are `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies`.
    """
    doc_sizes = scratch.materialize(
        docs.select("doc_id", "source", word_count(), _uniform_draw(config))
    )
    plan = _with_copy_count(doc_sizes, compute_sampling_rates(doc_sizes, config))
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def compute_sampling_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `documents`, `source_size`, `target` and `rate` per `source` from each row's `size`.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming that all
    earlier ones are capped gives a budget per unit of weight for the rest. Iterative redistribution
    converges to the maximum of these values, so no loop is needed.
    """
    source_totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    allocation_columns = {
        "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
        "most": F.col("source_size") * float(config.max_rate),
    }
    sources = scratch.materialize(
        config.weighting(scratch.materialize(source_totals)).withColumns(
            allocation_columns
        )
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running_totals(
        sources.filter("weight > 0"),
        [F.col("most") / F.col("weight"), "source"],
        {"most_so_far": "most", "weight_so_far": "weight"},
    )
    remaining_budget = config.budget * (total_size or 0) - F.expr("most_so_far - most")
    remaining_weight = F.greatest(
        (total_weight or 0) - F.expr("weight_so_far - weight"), F.col("weight")
    )
    budget_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )

    target = F.least("most", F.col("weight") * budget_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "documents", "source_size", target.alias("target"), rate.alias("rate")
    )


def _uniform_draw(config: MixConfig) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the document."""
    fallback_key = F.when(F.col("doc_id").isNull(), F.col("text"))
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", fallback_key), 64 - _DRAW_BITS
    )
    return (hash_bits / float(1 << _DRAW_BITS)).alias("draw")


def _with_copy_count(df: DataFrame, rates: DataFrame) -> DataFrame:
    joined = join_lookup(df, rates, ["source"], weight="documents")
    return joined.withColumn(
        "copies", F.expr("floor(rate) + if(draw < rate - floor(rate), 1, 0)")
    )
