"""Pipeline from raw drop files to the datasets for the executive and run health pages."""

from collections.abc import Sequence
from functools import partial

from tillhouse.ingest.job import IngestRun, run_ingest
from tillhouse.monitoring import runs
from tillhouse.reports import dashboard
from tillhouse.session import run_concurrently
from tillhouse.sources.drop_folder import DropFolder
from tillhouse.sources.tables import save_table
from tillhouse.warehouse.analytics import rebuild_analytics
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.views import publish_views

# Maps each available dashboard dataset to its source table and report function.
DATASETS = {
    "executive_kpis": ("fact_txns", dashboard.executive_kpis),
    "revenue_trend": ("fact_txns", dashboard.revenue_trend),
    "region_performance": ("fact_txns", dashboard.region_performance),
    "category_analysis": ("fact_txns", dashboard.category_analysis),
    "segment_share": ("fact_txns", dashboard.segment_share),
    "dashboard_slices": ("fact_txns", dashboard.filter_slices),
    "run_health_kpis": ("run_log", runs.health_kpis),
    "file_status_distribution": ("run_log", runs.status_distribution),
}
KPI_DATASETS = ("executive_kpis", "run_health_kpis")


def publish_dashboard(
    warehouse: Warehouse, figures: Sequence[str] = KPI_DATASETS
) -> None:
    """Rebuild the analytics table, publish the views and save the datasets named in `figures`.

    Datasets are written under the warehouse root.
    """

    def save_dataset(name: str) -> None:
        source_table, build_report = DATASETS[name]
        save_table(build_report(warehouse.table(source_table)), warehouse.root, name)

    publish_views(warehouse)
    save_tasks = (partial(save_dataset, name) for name in set(figures))
    run_concurrently(
        warehouse.spark, partial(rebuild_analytics, warehouse), *save_tasks
    )


def run_flow(
    drop_folder: DropFolder,
    output_dir: str,
    warehouse: Warehouse,
    force: bool = False,
    figures: Sequence[str] = KPI_DATASETS,
) -> IngestRun:
    """Ingest the drop folder, then publish the dashboard datasets from the updated warehouse."""
    run = run_ingest(drop_folder, output_dir, warehouse, force)
    publish_dashboard(warehouse, figures)
    return run
