"""Predict the probability that a sale is returned."""

from datetime import date
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame

from tillhouse import scratch
from tillhouse.functions.sql import aliased_columns
from tillhouse.reports.base import priced_sales

# Feature hashing bounds the model size regardless of how many misspelt values there are.
_HASH_BUCKETS = 1024
# Revenue, profit and margin are excluded because their sign leaks the label.
_CATEGORICAL_FEATURES = {
    f"{name}_bucket": f"pmod(hash(lower(trim({name}))), {_HASH_BUCKETS})"
    for name in ("product_category", "customer_segment", "region", "payment_method")
}
# Numeric features are coarsely binned on similar scales, each with a missing-value indicator.
_NUMERIC_FEATURES = {
    "discount_level": "coalesce(rint(discount / 4) / 2, 0)",
    "lacks_discount": "double(discount IS NULL)",
    "price_level": "coalesce(rint(ln(price) * 2) / 2, 0)",
    "lacks_price": "double(price IS NULL)",
    "units_level": "coalesce(rint(log1p(units_sold)), 0)",
    "lacks_units": "double(units_sold IS NULL)",
}
# Out-of-range discounts and non-finite prices are treated as missing.
_SANITIZED_INPUTS = {
    "discount": "if(discount_pct BETWEEN 0 AND 100, discount_pct, NULL)",
    "price": "if(unit_price < double('inf'), unit_price, NULL)",
}
_FEATURES = {**_CATEGORICAL_FEATURES, **_NUMERIC_FEATURES}
# The L2 (ridge) penalty, expressed as an equivalent number of training sales.
_PRIOR_STRENGTH = 2.0


def predict_return_risk(fact: DataFrame, scored_from: date) -> DataFrame:
    """Train on sales before `scored_from` and predict `return_probability` for the rest.

    The model is a logistic regression. Sales with identical features and label are aggregated
    into one weighted row first, so training iterations never rescan the fact table.
    """
    output_columns = ["transaction_id", "source_file", "txn_date", "return_flag"]
    labelled = priced_sales(fact, "return_flag IS NOT NULL").select(
        "*", *aliased_columns(**_SANITIZED_INPUTS)
    )
    sales = labelled.select(*output_columns, *aliased_columns(**_FEATURES))
    is_scored = f"txn_date >= DATE '{scored_from.isoformat()}'"
    training_data = (
        sales.filter(f"NOT {is_scored}")
        .groupBy(*_FEATURES, *aliased_columns(label="double(return_flag)"))
        .agg(*aliased_columns(weight="double(count(*))"))
    )
    probability = _fit(scratch.materialize(training_data))
    return sales.filter(is_scored).select(
        *output_columns, *aliased_columns(return_probability=probability)
    )


def _fit(training_data: DataFrame) -> str:
    """Fit the model and return its probability as SQL, so scoring needs no feature vectors."""
    sale_count, return_count = training_data.selectExpr(
        "sum(weight)", "sum(weight * label)"
    ).first()
    if not return_count or return_count == sale_count:
        return "1D" if return_count else "0D"

    encoded_columns = [f"{name}_vector" for name in _CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCols=encoded_columns,
        dropLast=False,
    ).fit(training_data)
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, *encoded_columns], outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / sale_count,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(assembler.transform(encoder.transform(training_data)))

    weights = iter(model.coefficients.toArray().tolist())
    terms = [
        f"{model.intercept!r}D",
        *(f"{name} * {next(weights)!r}D" for name in _NUMERIC_FEATURES),
    ]
    for name, size in zip(_CATEGORICAL_FEATURES, encoder.categorySizes):
        map_entries = (
            f"{bucket}, {w!r}D" for bucket, w in enumerate(islice(weights, size)) if w
        )
        terms.append(f"coalesce(map({', '.join(['-1, 0D', *map_entries])})[{name}], 0)")
    return f"1 / (1 + exp(-({' + '.join(terms)})))"
