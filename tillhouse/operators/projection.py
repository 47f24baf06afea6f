"""Helpers that control optimization and code generation for expensive projections."""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import aliased_columns


def with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    Catalyst pushes a filter below a plain projection by inlining the projected expression at every
    reference. It does not inline through a generator, so this wraps the expressions in one that
    emits exactly one row per input row.
    """
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def select_wide(
    df: DataFrame, *passthrough_columns: str, **expressions: str
) -> DataFrame:
    """Select `passthrough_columns` and many long `expressions`, bypassing whole-stage codegen.

    Whole-stage codegen would put them all in one Java method, and the JVM does not JIT-compile
    methods over 8,000 bytes. A projection containing a lambda is split into small methods instead.
    """
    name, first_expr = next(iter(expressions.items()))
    with_lambda = {name: f"transform(array({first_expr}), same -> same)[0]"}
    return df.select(
        *passthrough_columns, *aliased_columns(**expressions | with_lambda)
    )
