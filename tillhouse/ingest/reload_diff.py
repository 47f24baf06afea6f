"""Compute the per-sale changes that reloading a drop folder's already loaded files would make."""

from pyspark.sql import DataFrame

from tillhouse import scratch
from tillhouse.cleaning import chain
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.ingest.staged import get_loadable_rows
from tillhouse.ingest.transform import screened_rows
from tillhouse.operators.joins import join_lookup
from tillhouse.schemas import FACT_COLUMNS
from tillhouse.sources.drop_folder import DropFolder, build_drop_batches, union_all

_SALE_KEY = ["source_file", "transaction_id"]
_COMPARED_COLUMNS = [name for name in FACT_COLUMNS if name != "loaded_at"]


def reload_diff(drop_folder: DropFolder, fact: DataFrame) -> DataFrame:
    """Return one row per file and transaction id whose stored rows would change on reload.

    Rows with no transaction id count as one sale per file. `change_kind` is `added`, `removed` or
    `changed`; for `changed`, `changed_columns` lists the columns whose values differ. Files that
    are not loaded or have an invalid header are excluded, since they would not be reloaded.
    """
    versions = scratch.materialize(_count_row_versions(drop_folder, fact))
    diffs = scratch.materialize(
        versions.groupBy(*_SALE_KEY)
        .agg(
            *aliased_columns(
                old_rows="sum(old)",
                new_rows="sum(new)",
                old_revenue="double(sum(net_revenue * nullif(old, 0)))",
                new_revenue="double(sum(net_revenue * nullif(new, 0)))",
                differs="bool_or(old != new)",
                versions="count(*)",
            )
        )
        .filter("differs")
    )
    changed = diffs.filter("old_rows > 0 AND new_rows > 0").select(
        *_SALE_KEY, "versions"
    )
    column_diffs = _changed_columns(
        join_lookup(versions, changed, _SALE_KEY, "semi", weight="versions")
    )
    change_kind = "CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END"
    return join_lookup(diffs, column_diffs, _SALE_KEY, "left").selectExpr(
        *_SALE_KEY,
        f"{change_kind} AS change_kind",
        *("old_rows", "new_rows", "old_revenue", "new_revenue"),
        f"if({change_kind} = 'changed', coalesce(changed_columns, ''), NULL) AS changed_columns",
    )


def _count_row_versions(drop_folder: DropFolder, fact: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in the stored (`old`) and reloaded (`new`) data."""
    listing = drop_folder.listing()
    loaded_files = fact.selectExpr("source_file AS file_name").distinct()
    file_rows = (
        listing.files()
        .join(loaded_files, "file_name", "semi")
        .select("file_name")
        .collect()
    )
    batches = build_drop_batches(listing, [name for (name,) in file_rows])

    header_checks = union_all(batch.header_checks() for batch in batches)
    valid_files = header_checks.filter("is_valid").selectExpr(
        "file_name AS source_file"
    )
    old = join_lookup(fact, valid_files, ["source_file"], "semi")
    validated = union_all(map(screened_rows, batches))
    new = get_loadable_rows(
        chain.cast_to_fact_schema(validated.filter("reject_reason IS NULL"))
    )
    combined = old.selectExpr(*_COMPARED_COLUMNS, "true AS is_old").union(
        new.selectExpr(*_COMPARED_COLUMNS, "false")
    )
    count_exprs = aliased_columns(old="count_if(is_old)", new="count_if(NOT is_old)")
    return combined.groupBy(*_COMPARED_COLUMNS).agg(*count_exprs)


def _changed_columns(versions: DataFrame) -> DataFrame:
    """For each sale, list the columns with a value found only in the old or only in the new rows."""
    value_exprs = ", ".join(f"string({name})" for name in _COMPARED_COLUMNS)
    column_names = f"array({', '.join(map(literal, _COMPARED_COLUMNS))})"
    changed_names = (
        f"transform(sort_array(collect_set(place)), place -> {column_names}[place])"
    )
    return (
        versions.selectExpr(
            *_SALE_KEY,
            "old",
            "new",
            f"posexplode(array({value_exprs})) AS (place, value)",
        )
        .groupBy(*_SALE_KEY, "place", "value")
        .agg(*aliased_columns(is_one_sided="sum(old) = 0 OR sum(new) = 0"))
        .filter("is_one_sided")
        .groupBy(*_SALE_KEY)
        .agg(*aliased_columns(changed_columns=f"array_join({changed_names}, '|')"))
    )
