"""The four reporting views.

Each view is defined once and exposed both as a DataFrame function and as SQL for the catalog.
Published views are resolved at query time, so they reflect later loads without a refresh.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions.measures import (
    mean,
    performance_band,
    rounded_mean,
    rounded_percent,
    total,
)
from tillhouse.functions.periods import whole_seconds
from tillhouse.functions.sales import BOOKED_MONTH, HAS_POSITIVE_PRICE, REGION, UNITS
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.distinct import DistinctCount, Metrics, summarise
from tillhouse.schemas import FACT_COLUMNS
from tillhouse.warehouse.store import FACT_STORE, Warehouse

# Fallback cleanup for rows that were loaded without going through the cleaning pipeline.
_CLEANUP_EXPRS = {
    "region": REGION,
    "product_name": "coalesce(product_name, concat(product_category, ' - Unknown'))",
    "units_sold": f"try_cast({UNITS} AS int)",
}
REPORTED_COLUMNS = [name for name in FACT_COLUMNS if name != "cost_per_unit"]

CLEAN_TRANSACTIONS = f"""
    SELECT {", ".join(f"{_CLEANUP_EXPRS.get(name, name)} AS {name}" for name in REPORTED_COLUMNS)}
    FROM {{fact_txns}}
    WHERE {HAS_POSITIVE_PRICE}"""

_MONTHLY_METRICS = {
    "total_revenue": total("net_revenue"),
    "total_profit": total("gross_profit"),
    "total_units": f"sum({UNITS})",
    "total_orders": DistinctCount("transaction_id"),
    "unique_customers": DistinctCount("customer_id"),
    "avg_margin": rounded_mean("profit_margin_pct"),
}

# Revenue divided by the mean target, as an exact (numerator, denominator) pair.
_ATTAINMENT = ("sum(net_revenue) * count(monthly_target)", "sum(monthly_target)")

_SALESPERSON_MONTH_KEYS = (
    *BOOKED_MONTH,
    f"{REGION} AS region",
    "salesperson_id",
    "salesperson_name",
)
_SALESPERSON_METRICS = {
    "total_revenue": total("net_revenue"),
    "monthly_target": mean("monthly_target"),
    "target_achievement_pct": rounded_percent(*_ATTAINMENT, places=1),
    "total_profit": total("gross_profit"),
    "avg_margin": rounded_mean("profit_margin_pct"),
    "total_transactions": DistinctCount("transaction_id"),
    "unique_customers": DistinctCount("customer_id"),
    "return_count": "count_if(return_flag)",
    "performance_band": performance_band(*_ATTAINMENT),
}

RUN_DETAILS = (
    "log_id",
    "run_timestamp",
    "source_file",
    "rows_raw",
    "rows_clean",
    "rows_rejected",
    f"{rounded_percent('rows_rejected', 'rows_raw')} AS rejection_rate_pct",
    "status",
    "error_message",
)

# An unpartitioned LAG would send the whole log through one task. Only the first run in each second
# has a nonzero gap, so these windows hold at most one row per second of a day, or per logged day.
RUN_LOG = f"""
    WITH seconds AS (
        SELECT date(run_timestamp) AS run_day,
               {whole_seconds("run_timestamp")} AS run_second,
               min(struct(run_timestamp, log_id)).log_id AS opening_id
        FROM {{run_log}}
        GROUP BY ALL
    ), days AS (
        SELECT run_day, lag(max(run_second)) OVER (ORDER BY run_day) AS last_second_before
        FROM seconds
        GROUP BY run_day
    ), gaps AS (
        SELECT opening_id,
               run_second - coalesce(
                   lag(run_second) OVER (PARTITION BY run_day ORDER BY run_second),
                   last_second_before
               ) AS gap
        FROM seconds JOIN days USING (run_day)
    )
    SELECT {", ".join(RUN_DETAILS)}, if(opening_id IS NULL, 0, gap) AS seconds_since_last_run
    FROM {{run_log}} LEFT JOIN gaps ON log_id = opening_id"""


def _build_summary_sql(group_keys: Sequence[str], metrics: Metrics) -> str:
    """Build a single aggregate query, so Spark can apply predicate pushdown and column pruning."""
    columns = [*group_keys, *(f"{expr} AS {name}" for name, expr in metrics.items())]
    return f"SELECT {', '.join(columns)} FROM {{fact_txns}} WHERE {HAS_POSITIVE_PRICE} GROUP BY ALL"


VIEWS = {
    "clean_transactions_view": CLEAN_TRANSACTIONS,
    "monthly_summary": _build_summary_sql(BOOKED_MONTH, _MONTHLY_METRICS),
    "salesperson_performance": _build_summary_sql(
        _SALESPERSON_MONTH_KEYS, _SALESPERSON_METRICS
    ),
    "run_log_view": RUN_LOG,
}
_TABLES = ("fact_txns", "run_log")


def clean_transactions(fact: DataFrame) -> DataFrame:
    """Filter to positive prices, clean up region, product name and units, and drop unit cost."""
    return fact.sparkSession.sql(CLEAN_TRANSACTIONS, fact_txns=fact)


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Return revenue, profit, units, orders, customers and margin per booked month."""
    return summarise(fact.filter(HAS_POSITIVE_PRICE), BOOKED_MONTH, _MONTHLY_METRICS)


def salesperson_performance(fact: DataFrame) -> DataFrame:
    """Return revenue against target and a performance band per salesperson and booked month."""
    return summarise(
        fact.filter(HAS_POSITIVE_PRICE), _SALESPERSON_MONTH_KEYS, _SALESPERSON_METRICS
    )


def run_log_details(run_log: DataFrame) -> DataFrame:
    """Return the run log with each run's rejection rate and whole seconds since the previous run."""
    return run_log.sparkSession.sql(RUN_LOG, run_log=run_log)


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace `VIEWS`, plus a `fact_txns` view that omits the partition column."""
    qualified_names = {name: warehouse.sql_name(name) for name in _TABLES}
    definitions = {
        "fact_txns": f"SELECT {', '.join(FACT_COLUMNS)} FROM {warehouse.sql_name(FACT_STORE)}",
        **{
            name: template.format(**qualified_names) for name, template in VIEWS.items()
        },
    }
    for name, query in definitions.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.sql_name(name)} AS {query}"
        )


def get_object_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the column and row counts of both tables and each view, queried via the catalog."""

    def get_size(name: str) -> DataFrame:
        df = warehouse.table(name)
        column_count = str(len(df.columns))
        return df.agg(
            *aliased_columns(
                object_name=f"'{name}'", column_count=column_count, row_count="count(*)"
            )
        )

    return reduce(lambda a, b: a.unionByName(b), map(get_size, [*_TABLES, *VIEWS]))
