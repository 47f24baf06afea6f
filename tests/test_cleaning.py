"""Test the individual data cleaning rules. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

from tests.support.rows import make_df, with_row_ids, raw_row
from tillhouse.cleaning import chain, quality

REJECTED_CASES = [
    ({"date": "31-02-2024", "unit_price": "x"}, "bad_date"),
    ({"date": None}, "bad_date"),
    *(
        ({"unit_price": text}, "corrupt_price")
        for text in ["$65", "1,200", "NaN", None]
    ),
    *(({"unit_price": text}, "corrupt_price") for text in ["rs.1", " Rs.1"]),
    ({"unit_price": "Rs.Rs.1", "discount_pct": "101"}, "corrupt_price"),
    *(({"unit_price": text}, "business_rule") for text in ["0", "-5"]),
    *(
        ({"discount_pct": text}, "business_rule")
        for text in ["-1", "100.5", "5%", None]
    ),
    *(({"units_sold": text}, "business_rule") for text in ["two", "-2147483648", None]),
]
VALID_CASES = [
    (
        {"date": "29-02-2024"},
        {"txn_date": date(2024, 2, 29), "yearmonth": "2024-02", "month": 3},
    ),
    ({"unit_price": "Rs.65000.5"}, {"unit_price": 65000.5}),
    ({"unit_price": "Rs. 65"}, {"unit_price": 65.0}),
    ({"discount_pct": "100"}, {"discount_pct": 100.0}),
    ({"units_sold": "-12.7"}, {"units_sold": 12}),
    ({"region": " éVRIN hILLS-east"}, {"region": " Évrin Hills-east"}),
    ({"product_name": None}, {"product_name": "Garden - Unknown Product"}),
    ({"product_name": None, "product_category": None}, {"product_name": None}),
    ({"product_name": ""}, {"product_name": ""}),
    ({"net_revenue": "-3250000.375"}, {"net_revenue": Decimal("-3250000.38")}),
    ({"net_revenue": "#VALUE!", "month": "Sept"}, {"net_revenue": None, "month": None}),
    ({"return_flag": " Y "}, {"return_flag": True}),
    ({"return_flag": "on"}, {"return_flag": None}),
]


def make_raw_df(spark, row_overrides):
    return make_df(
        spark,
        "drop_rows",
        with_row_ids(raw_row(**overrides) for overrides in row_overrides),
    )


def test_reject_reason_is_first_failed_check(spark):
    rejected_df = quality.rejected_rows(
        make_raw_df(spark, [overrides for overrides, _ in REJECTED_CASES])
    )
    reasons = [row.reject_reason for row in rejected_df.orderBy("row_id").collect()]
    assert reasons == [reason for _, reason in REJECTED_CASES]


def test_valid_rows_are_normalized_and_cast(spark):
    rows = (
        chain.clean(make_raw_df(spark, [overrides for overrides, _ in VALID_CASES]))
        .orderBy("row_id")
        .collect()
    )
    for row, (_, expected) in zip(rows, VALID_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected


def test_removes_only_exact_duplicates_within_a_file(spark):
    row_overrides = [{"customer_id": None}] * 3 + [
        {"customer_id": None, "source_file": "b.csv"},
        {"customer_id": None, "region": "NORTH BAY"},
        {"customer_id": ""},
    ]
    deduped = (
        chain.deduplicate(make_raw_df(spark, row_overrides))
        .select("row_id", "copies")
        .collect()
    )
    assert dict(deduped) == {1: 3, 4: 1, 5: 1, 6: 1}


def test_repeated_invalid_row_counts_as_duplicate(spark):
    report = quality.quality_report(
        make_raw_df(spark, [{}, {"date": "x"}, {"date": "x"}])
    )
    assert [tuple(row) for row in report.collect()] == [("a.csv", 3, 1, 2, 1, 1, 0, 0)]


def test_deduplication_respects_column_boundaries(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        (None, "abc"),
        ("abc", "null"),
    ]
    pairs += [
        pair
        for text in ["\1\0\0\0", "\7\0\0\0"]
        for pair in [(text, None), (None, text)]
    ]
    row_overrides = [
        {"salesperson_id": first, "salesperson_name": second} for first, second in pairs
    ]
    assert (
        quality.quality_report(make_raw_df(spark, row_overrides))
        .first()
        .duplicates_removed
        == 0
    )
