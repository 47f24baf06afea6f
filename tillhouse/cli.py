"""Run a job on a warehouse. The exit status is 1 if a file failed, and 2 if input is missing."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning import queries as cleaning
from tillhouse.cleaning.chain import clean
from tillhouse.ingest import queries as previews
from tillhouse.ingest.bulk_load import load_staged
from tillhouse.ingest.isolation import format_error
from tillhouse.ingest.job import run_ingest
from tillhouse.ingest.output_load import load_output
from tillhouse.ingest.reload_diff import reload_diff
from tillhouse.ingest.snapshot import snapshot_drop_folder, snapshot_stage
from tillhouse.ingest.transform import transform_folder
from tillhouse.models import queries as models
from tillhouse.monitoring import queries as monitoring
from tillhouse.plans.dashboard_flow import DATASETS, KPI_DATASETS, run_flow
from tillhouse.reports import queries as reports
from tillhouse.schemas import RAW_ROW_COLUMNS, SUCCESS, to_ddl
from tillhouse.session import build_session
from tillhouse.sources.drop_folder import DropFolder
from tillhouse.sources.tables import table_path
from tillhouse.sources.text_folder import TextFolder
from tillhouse.streaming.drops import watch_drop_folder
from tillhouse.warehouse import analytics, corrections, views
from tillhouse.warehouse import queries as warehouse_queries
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

# Every query that changes nothing, by name. Those about deliveries need a snapshot first.
REPORTS = {
    name: query
    for module in (reports, monitoring, models, cleaning, previews)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
} | {
    name: getattr(warehouse_queries, name)
    for name in [*views.VIEWS, "merge_restatement"]
}


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the tables if absent, publish the views, and show the size of each."""
    warehouse = Warehouse(spark, args.warehouse, args.database, args.buckets)
    views.publish_views(warehouse)
    views.get_object_sizes(warehouse).show(truncate=False)


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Check, clean, load and log the new files of a drop folder."""
    warehouse = _open_warehouse(spark, args)
    site = _open_drop_folder(spark, args), args.output, warehouse
    run = run_ingest(*site, args.force, args.only, resent=args.resent)
    print(json.dumps(run.summary()))
    return run.failed > 0


def flow(spark: SparkSession, args: Namespace) -> bool:
    """Ingest, then rebuild the analytics table and publish the dashboard's data."""
    warehouse = _open_warehouse(spark, args)
    run = run_flow(
        _open_drop_folder(spark, args), args.output, warehouse, args.force, args.figures
    )
    print(json.dumps(run.summary()))
    return run.failed > 0


def watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest drop files as they arrive, resuming from a checkpoint."""
    drop = _open_drop_folder(spark, args)
    warehouse = _open_warehouse(spark, args)
    watch_drop_folder(
        drop, args.output, warehouse, args.checkpoint, args.every
    ).awaitTermination()


def transform(spark: SparkSession, args: Namespace) -> bool:
    """Clean every drop file into CSV output and report on each, without loading."""
    files = transform_folder(_open_drop_folder(spark, args), args.output)
    for file in files.toLocalIterator():
        print(json.dumps(file.asDict()))
    return not files.filter(files.status != SUCCESS).isEmpty()


def diff(spark: SparkSession, args: Namespace) -> None:
    """Show which sales a reload of the loaded drop files would add, remove or change."""
    _save_or_show(
        reload_diff(
            _open_drop_folder(spark, args), _open_warehouse(spark, args).fact()
        ),
        args,
    )


def headers(spark: SparkSession, args: Namespace) -> bool:
    """Check the header of every drop file, and list the columns that each lacks or adds."""
    checks = _open_drop_folder(spark, args).check_headers()
    _save_or_show(checks.orderBy("is_valid", "file_name"), args)
    return not checks.filter("NOT is_valid").isEmpty()


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Store a drop folder as tables, for reports on what it holds. Nothing is loaded."""
    snapshot_drop_folder(_open_drop_folder(spark, args), args.warehouse)
    if args.stage:
        snapshot_stage(TextFolder(spark, args.stage), args.warehouse)


def load(spark: SparkSession, args: Namespace) -> bool:
    """Bulk-load new staged files, or a transform's output, skipping the lines that do not fit."""
    if args.output:
        run = load_output(args.output, _open_warehouse(spark, args))
        print(json.dumps(run.summary()))
        return run.failed > 0
    counts = load_staged(
        TextFolder(spark, args.stage), _open_warehouse(spark, args)
    ).counts
    counts.orderBy("rows_error", ascending=False).show(truncate=False)
    return not counts.filter("load_status = 'LOAD_FAILED'").isEmpty()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the monthly analytics table, or only the months that have changed."""
    job = (
        analytics.update_analytics if args.incremental else analytics.rebuild_analytics
    )
    print(json.dumps({"refreshed_months": len(job(_open_warehouse(spark, args)))}))


def star(spark: SparkSession, args: Namespace) -> None:
    """Publish the sales as a star schema whose keys stay as they are."""
    warehouse = _open_warehouse(spark, args)
    StarSchema(spark, warehouse.root).publish(warehouse.fact())


def rebucket(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the fact table with another number of partitions per month."""
    _open_warehouse(spark, args).rebucket(args.buckets)


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the replaced folders and notes, which may be deleted while no job runs."""
    warehouse = _open_warehouse(spark, args)
    derived = (
        analytics.open_analytics(warehouse),
        StarSchema(spark, warehouse.root).sales,
    )
    for table in (warehouse.store, *derived):
        for location in table.obsolete():
            print(location)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Clean a table of raw rows, by default the snapshot's, and upsert them by transaction id."""
    path = args.rows or table_path(args.warehouse, "drop_rows")
    raw = spark.read.schema(to_ddl(RAW_ROW_COLUMNS)).parquet(path)
    merged = corrections.merge_sales(_open_warehouse(spark, args), clean(raw))
    merged.groupBy("merge_action").count().show()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Keep only the latest load of each file that was loaded more than once."""
    corrections.remove_double_loads(_open_warehouse(spark, args)).filter(
        "loads > 1"
    ).show(truncate=False)


def report(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a view, report, check or model, or save all of them."""
    query = REPORTS[args.name]
    _save_or_show(
        query(spark, args.warehouse, **_parse_query_parameters(query, args.set)), args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query of your own over the tables and views of a warehouse."""
    warehouse = _open_warehouse(spark, args)
    views.publish_views(warehouse)
    analytics.open_analytics(warehouse)
    StarSchema(spark, warehouse.root).register(warehouse)
    _save_or_show(warehouse.sql(args.query), args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return 1 if args.job(build_session(), args) else 0
    except (AnalysisException, FileNotFoundError) as error:
        logger.error("%s", format_error(error))
        return 2


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _open_drop_folder(spark: SparkSession, args: Namespace) -> DropFolder:
    return DropFolder(spark, args.drop, args.escaped_names)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.save(args.save, args.format, header=True, escape='"')
    else:
        _suppress_scientific_notation(result).show(args.rows, truncate=False)


def _suppress_scientific_notation(result: DataFrame) -> DataFrame:
    """Spark would show ten million as 1.0E7."""
    shown = (
        f"format_number(c{place}, '#,##0.####')" if kind == "double" else f"c{place}"
        for place, (_, kind) in enumerate(result.dtypes)
    )
    # A query may give two columns one name, so they are picked by place.
    by_place = result.toDF(*(f"c{place}" for place in range(len(result.columns))))
    return by_place.selectExpr(*shown).toDF(*result.columns)


def _parse_query_parameters(
    query: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """NAME=VALUE texts as keyword arguments, of the types that the query declares."""
    _, _, *optional = inspect.signature(query).parameters.values()
    parsers = {
        int: int,
        float: float,
        date: date.fromisoformat,
        date | None: date.fromisoformat,
    }
    known = {each.name: parsers.get(each.annotation, str) for each in optional}
    given = {
        name: value for name, _, value in (each.partition("=") for each in assignments)
    }
    if unknown := given.keys() - known.keys():
        raise SystemExit(
            f"{query.__name__} takes {sorted(known)}, not {sorted(unknown)}"
        )
    return {name: known[name](value) for name, value in given.items()}


def _build_parser() -> ArgumentParser:
    stored = ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    stored.add_argument("--database", help="its name in SQL")
    dropped = ArgumentParser(add_help=False)
    dropped.add_argument(
        "--drop", required=True, help="folder of the branches' CSV files"
    )
    dropped.add_argument(
        "--escaped-names", action="store_true", help="names are percent-encoded"
    )
    cleaned = ArgumentParser(add_help=False, parents=[dropped])
    cleaned.add_argument(
        "--output", required=True, help="folder for the clean CSV output"
    )
    forced = ArgumentParser(add_help=False)
    forced.add_argument(
        "--force", action="store_true", help="reload files loaded before"
    )
    shown = ArgumentParser(add_help=False)
    shown.add_argument("--rows", type=int, default=50, help="how many rows to show")
    shown.add_argument("--save", help="new folder for the whole result")
    shown.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(job: Callable, *shared: ArgumentParser) -> ArgumentParser:
        command = commands.add_parser(job.__name__, help=job.__doc__, parents=shared)
        command.set_defaults(job=job)
        return command

    add(setup, stored).add_argument(
        "--buckets", type=int, help="partitions per month, if new"
    )
    command = add(ingest, stored, cleaned, forced)
    command.add_argument(
        "--only", default="*", help="a pattern of names, such as '2024_11_*'"
    )
    command.add_argument(
        "--resent", action="store_true", help="reload only the changed files"
    )
    command = add(flow, stored, cleaned, forced)
    command.add_argument("--figures", nargs="+", choices=DATASETS, default=KPI_DATASETS)
    command = add(watch, stored, cleaned)
    command.add_argument(
        "--checkpoint", required=True, help="folder that keeps the progress"
    )
    command.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    add(transform, cleaned)
    add(headers, dropped, shown)
    add(snapshot, stored, dropped).add_argument(
        "--stage", help="a folder of staged files as well"
    )
    add(diff, stored, dropped, shown)
    source = add(load, stored).add_mutually_exclusive_group(required=True)
    source.add_argument("--stage", help="folder of staged CSV files")
    source.add_argument("--output", help="folder that transform has written")
    add(star, stored)
    add(rebucket, stored).add_argument("--buckets", type=int, required=True)
    add(obsolete, stored)
    add(refresh, stored).add_argument("--incremental", action="store_true")
    add(merge, stored).add_argument("--rows", help="Parquet table of raw rows")
    add(repair, stored)
    command = add(report, stored, shown)
    command.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="year=2023"
    )
    add(sql, stored, shown).add_argument(
        "query", help="such as 'SELECT * FROM monthly_summary'"
    )
    return parser
