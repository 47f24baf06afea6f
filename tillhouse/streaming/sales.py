"""Streaming updates of daily revenue and target progress. No per-sale state is stored."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import ratio, total
from tillhouse.functions.sql import aliased_columns, hash_prefixed_key
from tillhouse.reports.base import priced_sales
from tillhouse.sources.tables import PeriodTable
from tillhouse.streaming.base import start_foreach_batch, start_stream

_DAILY_COLUMNS = {
    "txn_date": "date",
    "region": "string",
    "sale_rows": "bigint",
    "return_count": "bigint",
    "revenue": "double",
    "profit": "double",
}
_SUM_TYPE = "decimal(28,2)"
_PROGRESS_KEYS = ["salesperson_id", "month_start"]
_PROGRESS_COLUMNS = {
    "salesperson_id": "string",
    "month_start": "date",
    "revenue": "double",
    "monthly_target": "double",
    "reached_on": "date",
    "days": f"map<date, {_SUM_TYPE}>",
    "target_sum": _SUM_TYPE,
    "target_rows": "bigint",
    "batch_id": "bigint",
}
# Internal state columns of the progress table, used only for incremental updates.
PROGRESS_STATE_COLUMNS = ("days", "target_sum", "target_rows", "batch_id")


def daily_revenue_table(spark: SparkSession, data_dir: str) -> PeriodTable:
    """Return the sink table for `track_daily_revenue`."""
    return PeriodTable(
        spark, data_dir, "daily_revenue", _DAILY_COLUMNS, "string(year(txn_date))"
    )


def track_daily_revenue(
    sales: DataFrame, table: PeriodTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert sales, returns, revenue and profit per day and region, including late-arriving sales."""
    grouped = priced_sales(sales).groupBy("txn_date", "region")
    daily_metrics = grouped.agg(
        *aliased_columns(
            sale_rows="count(*)",
            return_count="count_if(return_flag)",
            revenue=total("net_revenue"),
            profit=total("gross_profit"),
        )
    )
    return start_stream(
        daily_metrics,
        lambda updates: table.upsert(updates, ["txn_date", "region"]),
        checkpoint,
        every,
    )


def target_progress_table(spark: SparkSession, data_dir: str) -> PeriodTable:
    """Return the sink table for `track_target_progress`, with `PROGRESS_STATE_COLUMNS` last."""
    return PeriodTable(
        spark, data_dir, "target_progress", _PROGRESS_COLUMNS, "string(month_start)"
    )


def track_target_progress(
    sales: DataFrame, table: PeriodTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Track each salesperson's monthly revenue and the first day it closed at or above target.

    A late-arriving sale can move that date earlier or later, so it is recomputed from the month's
    daily totals. These are stored in the sink table, so the stream itself is stateless.
    """
    attributed_sales = priced_sales(sales, "salesperson_id IS NOT NULL").select(
        "salesperson_id",
        "txn_date",
        "net_revenue",
        "monthly_target",
        *aliased_columns(month_start="trunc(txn_date, 'month')"),
    )
    return start_foreach_batch(
        attributed_sales, partial(_merge_batch, table), checkpoint, every
    )


def _merge_batch(table: PeriodTable, sales: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the monthly totals. A new checkpoint overwrites the table."""
    incoming = _aggregate_monthly_sales(sales).select(
        "*", *aliased_columns(batch_id=f"{batch_id}L")
    )
    if batch_id == 0:
        table.replace_all(_with_progress(incoming))
        return

    def null_safe_add(left: str, right: str) -> str:
        return f"cast(coalesce({left}, 0) + coalesce({right}, 0) AS {_SUM_TYPE})"

    update_exprs = {
        "days": f"map_zip_with(old.days, new.days, (day, a, b) -> {null_safe_add('a', 'b')})",
        "target_sum": null_safe_add("old.target_sum", "new.target_sum"),
        "target_rows": "old.target_rows + new.target_rows",
        "batch_id": "new.batch_id",
    }
    # Leave rows that already have this batch ID unchanged, so that replays are idempotent.
    merge_exprs = {
        name: f"if(old.batch_id < new.batch_id, {expr}, coalesce(old.{name}, new.{name}))"
        for name, expr in update_exprs.items()
    }
    existing = table.read(table.periods_of(sales))
    joined = existing.alias("old").join(incoming.alias("new"), _PROGRESS_KEYS, "full")
    table.replace_periods(
        _with_progress(joined.select(*_PROGRESS_KEYS, *aliased_columns(**merge_exprs)))
    )


def _aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate by salesperson and month, with a map of daily revenue (at most 31 entries)."""
    daily_totals = sales.groupBy(*_PROGRESS_KEYS, "txn_date").agg(
        *aliased_columns(
            amount="coalesce(sum(net_revenue), 0)",
            target_sum="sum(monthly_target)",
            target_rows="count(monthly_target)",
        )
    )
    monthly_totals = daily_totals.groupBy(
        *hash_prefixed_key("salesperson_id"), "month_start"
    ).agg(
        *aliased_columns(
            days="map_from_entries(collect_list(struct(txn_date, amount)))",
            target_sum=f"cast(sum(target_sum) AS {_SUM_TYPE})",
            target_rows="sum(target_rows)",
        )
    )
    return monthly_totals.select(*_PROGRESS_KEYS, "days", "target_sum", "target_rows")


def _with_progress(monthly_totals: DataFrame) -> DataFrame:
    is_target_met = (
        "target_sum > 0 AND (so_far.amount + day.value) * target_rows >= target_sum"
    )
    progress_expr = f"""
        aggregate(
            sort_array(map_entries(days)),
            struct(cast(0 AS decimal(38, 2)) AS amount, date(NULL) AS reached_on),
            (so_far, day) -> struct(
                so_far.amount + day.value AS amount,
                coalesce(so_far.reached_on, if({is_target_met}, day.key, NULL)) AS reached_on
            )
        )"""
    return monthly_totals.select("*", *aliased_columns(outcome=progress_expr)).select(
        "*",
        *aliased_columns(
            revenue="double(outcome.amount)",
            monthly_target=ratio("target_sum", "target_rows"),
            reached_on="outcome.reached_on",
        ),
    )
