"""Detect sales that pass validation but are outliers within their peer groups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.sales import HAS_KNOWN_PRODUCT
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.projection import select_wide
from tillhouse.reports.base import priced_sales

_OUTPUT_COLUMNS = (
    "transaction_id",
    "source_file",
    "txn_date",
    "salesperson_id",
    "customer_id",
    "product_name",
    "units_sold",
    "unit_price",
    "discount_pct",
)
# Pseudo-observations added to each peer group to shrink its variance towards the prior.
_PRIOR_PEER_COUNT = 3


@dataclass(frozen=True)
class _PeerComparison:
    """SQL expressions for a metric and its peer group key, with the prior standard deviation."""

    value: str
    peers: str
    usual_spread: float


_COMPARISONS = {
    "price_for_product": _PeerComparison(
        value=f"if({HAS_KNOWN_PRODUCT}, ln(unit_price), NULL)",
        peers="concat(year(txn_date), ' ', product_name)",
        usual_spread=0.1,
    ),
    "units_for_segment": _PeerComparison(
        value="log1p(units_sold)",
        peers="concat(customer_segment, ' ', product_category)",
        usual_spread=0.4,
    ),
    "units_for_customer": _PeerComparison(
        "log1p(units_sold)", "customer_id", usual_spread=0.4
    ),
    "discount_for_salesperson": _PeerComparison(
        "discount_pct", "salesperson_id", usual_spread=7.0
    ),
}


def rank_anomalies(fact: DataFrame) -> DataFrame:
    """Return every priced sale with its `anomaly_score`, `main_reason` and `anomaly_rank`.

    Each comparison gives the sale's absolute z-score within its peer group. The sale is excluded
    from the mean and standard deviation, so an outlier cannot mask itself in a small group. The
    anomaly score is the Euclidean norm of the z-scores. Rank 1 is the most anomalous, and ties
    share a rank.
    """
    scored = scratch.materialize(_score_sales(priced_sales(fact)))
    # Rank the distinct rounded scores, which are far fewer than the sales, to avoid a full sort.
    score_counts = scored.groupBy("anomaly_score").count()
    running_counts = with_running_totals(
        score_counts, [F.desc("anomaly_score")], {"through": "count"}
    )
    ranked = join_lookup(scored, running_counts, ["anomaly_score"], weight="count")
    return ranked.select(
        *scored.columns, *aliased_columns(anomaly_rank="through - count + 1")
    )


def _score_sales(sales: DataFrame) -> DataFrame:
    values = {f"{name}_value": spec.value for name, spec in _COMPARISONS.items()}
    peer_keys = {f"{name}_peers": spec.peers for name, spec in _COMPARISONS.items()}
    sales = enriched = sales.select(
        *_OUTPUT_COLUMNS, *aliased_columns(**values, **peer_keys)
    )
    for name in _COMPARISONS:
        key, value = f"{name}_peers", f"{name}_value"
        moments = {
            "n": "count(*)",
            "mean": f"avg({value})",
            "variance": f"var_pop({value})",
        }
        peer_stats = (
            sales.filter(f"{key} IS NOT NULL AND {_is_usable(value)}")
            .groupBy(key)
            .agg(
                *aliased_columns(
                    **{f"{name}_{moment}": sql for moment, sql in moments.items()}
                )
            )
        )
        enriched = join_lookup(enriched, peer_stats, [key], "left", weight=f"{name}_n")

    z_scores = {
        name: _leave_one_out_distance(name, spec.usual_spread)
        for name, spec in _COMPARISONS.items()
    }
    l2_norm = f"sqrt({' + '.join(f'{name} * {name}' for name in _COMPARISONS)})"
    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in _COMPARISONS)
    return select_wide(enriched, *_OUTPUT_COLUMNS, **z_scores).select(
        *_OUTPUT_COLUMNS,
        *aliased_columns(
            anomaly_score=f"rint({l2_norm} * 1e4) / 1e4",
            main_reason=f"CASE greatest({', '.join(_COMPARISONS)}) {reason_cases} END",
        ),
    )


def _is_usable(value: str) -> str:
    """Build a SQL predicate checking that `value` is non-null and its square cannot overflow."""
    return f"abs({value}) < 1e100"


def _leave_one_out_distance(name: str, prior_stddev: float) -> str:
    """Build SQL for the absolute leave-one-out z-score, from group stats that include the sale."""
    value, n, mean, variance = (
        f"{name}_{suffix}" for suffix in ("value", "n", "mean", "variance")
    )
    sale_sum_sq = f"pow({value} - {mean}, 2) * {n} / ({n} - 1)"
    peer_sum_sq = f"greatest({n} * {variance} - {sale_sum_sq}, 0)"
    prior_sum_sq = _PRIOR_PEER_COUNT * prior_stddev**2
    peer_variance = (
        f"({peer_sum_sq} + {prior_sum_sq}D) / ({n} - 2 + {_PRIOR_PEER_COUNT})"
    )
    return f"if({n} > 1 AND {_is_usable(value)}, sqrt({sale_sum_sq} / ({peer_variance})), 0)"
