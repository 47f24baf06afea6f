"""Generate small synthetic tables with many edge cases.

Values are sampled from small pools to produce ties, rounding midpoints, zero sums, all-null
groups and skewed keys. The malformed text is intentional.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support.rows import (
    run_log_row,
    csv_line,
    drop_lines,
    with_row_ids,
    raw_row,
    sale_row,
)
from tillhouse.schemas import FACT_COLUMNS, MONEY_COLUMNS, RAW_COLUMNS

_AMOUNTS = [None, "0", "0.01", "0.02", "-0.01", "80", "100", "100", "-100", "1234.55"]
_FILES = [
    *(f"2024_{month:02}_b1_sales.csv" for month in (1, 2, 2, 2, 5, 12)),
    "2023_11_B2_sales.csv",
    "2024_03_b-3_sales.csv",
    "2024_13_b1_sales.csv",
    "2024_02_b1_sales.CSV",
    "by hand 'x' 100%.csv",
]
_DAYS = [
    *("2021-12-31", "2023-01-01", "2023-12-31"),
    *("2024-01-31", "2024-02-01", "2024-02-29", "2024-12-05"),
]

_FACT_VALUES = {
    "month": [None, 1, 13],
    "year": [None, 2023, 2024],
    "region": [
        None,
        "",
        "north bay",
        "NORTH  BAY",
        " North Bay",
        "évrin-hills",
        "ÉVRIN-HILLS",
    ],
    "salesperson_id": [None, "", "S2", "s2", "S3", "S4", "😀", "￮"],
    "salesperson_name": [None, "Bo"],
    "product_category": [None, "garden", "Lamps"],
    "product_name": [None, "", "Garden - Unknown Product", *"ABCDEFG"],
    "customer_segment": [None, "B2B", "b2b"],
    "customer_id": [None, "", "c1", "😀", "￮", *(f"C{n}" for n in range(30))],
    "units_sold": [None, 0, -3, 1, 2**31 - 1, -(2**31)],
    "unit_price": [None, 0.0, -5.0, 1.005, 12.49, 12.5, 200.0, 200.01],
    "discount_pct": [None, 0.0, -0.0, 2.5, 0.005, 100.0],
    **dict.fromkeys(MONEY_COLUMNS, _AMOUNTS),
    "return_flag": [None, True],
    "loaded_at": [datetime(2024, 7, 1), datetime(2024, 6, 30, 23, 59, 59, 999999)],
}

NUMBER_TEXTS = [
    *(
        "",
        " ",
        "0",
        "-0",
        "7",
        "+7",
        "-7",
        " 7 ",
        "7.",
        ".5",
        "-.5",
        "2.5",
        "-2.5",
        "12.7",
        "100",
    ),
    *(
        "100.01",
        "1.005",
        "-1.005",
        "1e2",
        "1E-2",
        "15e-1",
        "2147483647",
        "-2147483648",
        "1e400",
    ),
    *(
        "2147483648",
        "99999999999999999",
        "NaN",
        "Infinity",
        "1,200",
        "7f",
        "0x10",
        "\t7",
        "٧",
    ),
    *("NULL", "null", "Null", ".", "-", "e3", "1e", "--7", "7 7"),
]
FLAG_TEXTS = ["", "T", "yes", " Y ", "1", "No", "0", "on", "OFF", "2", "maybe", "NULL"]
_PLAIN_TEXTS = [
    *("", " ", "NULL", "null", 'a "b", c', " padded "),
    *("back\\slash", "#1", "😀" * 10, "x" * 101),
]
_PRICE_TEXTS = ["Rs.65", "Rs. 65", "rs.65", " Rs.65", "Rs.Rs.6", "Rs..5"]

_RAW_VALUES = {
    **dict.fromkeys(RAW_COLUMNS, _PLAIN_TEXTS),
    **dict.fromkeys(
        ["month", "year", "units_sold", "discount_pct", *MONEY_COLUMNS], NUMBER_TEXTS
    ),
    "transaction_id": [f"T{n}" for n in range(0, 900, 30)],
    "date": [
        "29-02-2024",
        "29-02-2023",
        "1-1-2024",
        "01-01-2024 ",
        "2024-01-01",
        "01-01-0000",
    ],
    "region": _FACT_VALUES["region"],
    "unit_price": [*NUMBER_TEXTS, *_PRICE_TEXTS * 4],
    "return_flag": FLAG_TEXTS,
}
_STAGE_VALUES = {
    **{
        name: _PLAIN_TEXTS if dtype == "string" else NUMBER_TEXTS
        for name, dtype in FACT_COLUMNS.items()
    },
    "txn_date": [
        "",
        "2024-02-29",
        "2023-02-29",
        "2024-1-1",
        "2024-01-01 ",
        "0000-01-01",
    ],
    "loaded_at": [
        *(
            "NULL",
            "2024-01-01T10:00:00",
            "2024-01-01 10:00:00.123456",
            "2024-01-01 24:00:00",
        ),
        *(
            "2024-01-01",
            "2024-01-01 10:00",
            "2024-01-01T10:00:00Z",
            "2024-01-01 10:00:60",
        ),
    ],
    "return_flag": FLAG_TEXTS,
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = Random(seed)
    drop_files = _generate_drop_files(rng)
    listing = [
        {
            "file_name": name,
            "size_bytes": len(lines),
            "modified_at": datetime(2025, 1, 1 + n % 3),
        }
        for n, (name, lines) in enumerate(drop_files.items())
        if name != "unlisted.csv"
    ]
    raw_rows = [
        _generate_raw_row(rng) | {"source_file": rng.choice(_FILES)} for _ in range(900)
    ]
    return {
        "fact_txns": _generate_fact_rows(rng),
        "run_log": _generate_log_rows(rng),
        "drop_rows": with_row_ids(raw_rows + rng.choices(raw_rows, k=100), start=-5),
        "drop_files": listing,
        "drop_lines": _generate_line_rows(rng, drop_files),
        "stage_lines": _generate_line_rows(rng, _generate_stage_files(rng)),
    }


def _random_overrides(rng: Random, pools: dict[str, list], probability: float) -> dict:
    return {
        name: rng.choice(pool)
        for name, pool in pools.items()
        if rng.random() < probability
    }


def _generate_fact_rows(rng: Random) -> list[dict]:
    rows = [
        sale_row(
            rng.choice(_DAYS),
            transaction_id=rng.choice([None, f"T{rng.randrange(600)}", f"U{n}"]),
            source_file=rng.choice([*_FILES, f"small {n % 25}.csv"]),
            **_random_overrides(rng, _FACT_VALUES, 0.4),
        )
        for n in range(700)
    ]
    chain_rows = [
        sale_row(
            "2022-06-01",
            transaction_id=f"link{n + offset}",
            source_file=f"chain {n * 7 % 20}.csv",
        )
        for n in range(20)
        for offset in (0, 1)
    ]
    return rows + chain_rows + rng.choices(rows, k=40)


def _generate_log_rows(rng: Random) -> list[dict]:
    rows = []
    for log_id in rng.sample(range(-20, 900), 150):
        timestamp = datetime(2024, 3, 31) + timedelta(
            days=rng.choice([0, 1, 89, 90, 91, 200]),
            seconds=rng.choice([-0.1, 0, 0.9, 1.1, 7200]),
        )
        raw_count, rejected_count = rng.choice(
            [(0, 0), (800, 1), (800, 1), (800, 3), (40, 39), (20000, 1)]
        )
        rows.append(
            run_log_row(
                log_id,
                timestamp.isoformat(),
                rng.choice([*["SUCCESS"] * 3, "FAILED", "LOAD_FAILED", "success"]),
                source_file=rng.choice(
                    [*_FILES[1:], "2024_03_b1_sales.csv", "new.csv", f"{log_id}"]
                ),
                rows_raw=raw_count,
                rows_clean=raw_count - rejected_count,
                rows_rejected=rejected_count,
                error_message=rng.choice([None, "", "first line\nsecond line"]),
            )
        )
    return rows


def _generate_raw_row(rng: Random) -> dict:
    nulls = _random_overrides(rng, dict.fromkeys(RAW_COLUMNS, [None]), 0.04)
    return raw_row(**(_random_overrides(rng, _RAW_VALUES, 0.2) | nulls))


def _generate_drop_files(rng: Random) -> dict[str, list[str]]:
    def generate_lines(header=RAW_COLUMNS, count=25):
        return drop_lines([_generate_raw_row(rng) for _ in range(count)], header)

    header, *body = generate_lines(count=60)
    edge_cases = [
        "",
        "   ",
        "\t",
        ",,,",
        '""',
        header,
        header,
        "transaction_id",
        "T9,05-03-2024",
    ]
    return {
        "new.csv": [header, *body, *body[:5], *edge_cases, body[0] + ",surplus"],
        "2025_01_b1_sales.csv": [header, *body],
        "2025_01_b1_sales (1) [é] {a,b}*+%41.csv": [header, "", *reversed(body)],
        "once more.csv": [header, *body, body[0]],
        "_09:30 ${env:HOME} \\'.csv": generate_lines(),
        "2024_02_b1_sales.csv": generate_lines(),
        "2024_05_b1_sales.csv": [header],
        "2024_12_b1_sales.csv": generate_lines(RAW_COLUMNS[1:]),
        "reordered.csv": generate_lines(
            ("note, internal", "", *reversed(RAW_COLUMNS), "Zone")
        ),
        "repeated name.csv": [
            header + ",region",
            *(line + ",Elsewhere" for line in body),
        ],
        "marked.csv": ["\ufeff" + ",".join(f'"{name}"' for name in RAW_COLUMNS), *body],
        "semicolons.csv": [line.replace(",", ";") for line in generate_lines()],
        "broken header.csv": [header + ',"open', *body],
        "blank first.csv": ["", header, *body],
        "empty.csv": [],
        "shouted.CSV": generate_lines(),
        "unfinished.csv.tmp": [header, *body],
        "unlisted.csv": generate_lines(),
    }


def _generate_stage_files(rng: Random) -> dict[str, list[str]]:
    header = csv_line(FACT_COLUMNS)
    valid = csv_line(sale_row().values())
    rows = [
        sale_row() | _random_overrides(rng, _STAGE_VALUES, 0.06) for _ in range(900)
    ]
    fuzzed = [csv_line(row.values()) for row in rows]
    malformed = [
        valid + ",",
        "T1",
        '"' + valid,
        'a"b' + valid,
        '"a"b' + valid,
        ' "a"' + valid[2:],
    ]
    return {
        "varied.csv": [
            header,
            *fuzzed,
            "",
            "  ",
            valid,
            valid,
            *malformed,
            "," * 26,
            header,
        ],
        "no header.csv.gz": [valid, valid],
        "blank first.csv": ["", valid],
        "only header.csv": [header],
        "all bad.csv": [header, *malformed],
    }


def _generate_line_rows(rng: Random, files: dict[str, list[str]]) -> list[dict]:
    """Return one row per line in random order. Line numbers have gaps and do not start at 1."""
    rows = [
        {"file_name": name, "line_no": 3 + 500 * n, "line": line}
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))
