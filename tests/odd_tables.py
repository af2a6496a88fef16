"""Variants of the smallest test tables: one with edge-case rows appended, and one empty.

All appended rows are synthetic, and many are deliberately corrupt.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
HEADER = "Invoice/Item Number,Date,Store Name,Zip Code,Vendor Name,Item Number,Bottles Sold,Sale,Volume Sold (Liters)"
TABLES = (
    "sales_feed feed_batches csv_lines sales_ledger metric_history scalar_states frequency_states check_rules "
    "sales_uploads orders lineitem customer part events documents"
).split()


def make_sale(number: int, **overrides) -> dict:
    """Build a raw feed row that passes all validation unless ``overrides`` make it invalid."""
    row = {
        "invoice_no": f"INV-{number:011}",
        "sale_date": "2022-05-04",
        "store_name": "Corner Shop",
        "zip_code": "01234",
        "vendor_name": "Still & Co",
        "item_number": "7",
        "bottles_sold": "2",
        "sale_amount": "10.50",
        "volume_sold": "1.50",
    }
    return row | overrides


def _build_feed_rows() -> list[dict]:
    numbers = [
        "",
        " ",
        "+6",
        "007",
        " 12 ",
        "\t12",
        "1.",
        ".5",
        "1.005",
        "-0.005",
        "1e2",
        "1E-400",
        "١٢",
        "NaN",
        "1d",
    ]
    numbers += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "9999999999.994",
        "9999999999.995",
        "1,5",
        "12\n",
    ]
    numbers += ["$3", "1,204.80", "1,204", "7.0"]
    dates = [
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2022-02-29",
        "2020-02-29",
        "2022-05-04\n",
        "13/45/2020",
        None,
    ]
    texts = [
        "",
        " ",
        'a "b", c',
        "back\\slash\\",
        "${x}",
        "it's",
        "É  é",
        " é é",
        "true",
        "x" * 5000,
    ]
    texts += [
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\ufeffmarked",
        "#comment",
        "\t",
        '"',
    ]
    batches = {
        -5: [
            make_sale(1, bottles_sold=n, sale_amount=n, volume_sold=n, item_number=n)
            for n in numbers
        ],
        0: [
            make_sale(i, sale_date=date, volume_sold="9999999999")
            for i, date in enumerate(dates)
        ],
        200: [
            make_sale(100 + i, store_name=t, vendor_name=t, zip_code="ZIP 1234567")
            for i, t in enumerate(texts[1:])
        ],
        201: [make_sale(100), make_sale(300), make_sale(301, bottles_sold=None)],
        202: [make_sale(300), make_sale(302, sale_amount="1.2e2")],
        203: [make_sale(302), make_sale(301)],
        204: [make_sale(400 + i, store_name=str(i)) for i in range(101)],
        205: [
            make_sale(
                600 + i, store_name=None if i == 100 else str(i), vendor_name="false"
            )
            for i in range(101)
        ],
        206: [dict.fromkeys(make_sale(0))] * 2,
        207: [make_sale(800, store_name="")],
        2**40: [make_sale(900, volume_sold=None), make_sale(901, bottles_sold="-0")],
    }
    return [
        {"batch_id": batch_id, "folder_year": 2019 if batch_id <= 0 else 2022} | row
        for batch_id, rows in batches.items()
        for row in rows
    ]


def _build_csv_line_rows() -> list[dict]:
    row = "INV-00000000001,2022-05-04,Shop,01234,Still,7,2,10.50,1.50"
    files = {
        9001: [None, row, "", row],
        9002: [
            HEADER + ",Date,,Extra,Extra",
            row + ",x,,y,z",
            '"",,"a""b","c, d',
            ",",
            "   ",
            "#" + row,
            row + ",x",
        ],
        9003: ["Volume Sold," + HEADER, "9," + row],
        9004: [HEADER],
        9005: ["", row],
        9006: [HEADER, row, HEADER],
        9007: [
            ",".join(reversed(HEADER.split(","))),
            ",".join(reversed(row.split(","))),
        ],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "folder_year": 2030, "line_text": line}
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def _build_ledger_rows() -> list[dict]:
    def make_row(batch_id: int, number: int, amount: str | None, **overrides) -> dict:
        numeric_fields = {
            "item_number": 7,
            "bottles_sold": 2,
            "volume_sold": Decimal("1.50"),
        }
        return {"batch_id": batch_id} | make_sale(
            number, **numeric_fields | overrides, sale_amount=amount and Decimal(amount)
        )

    boundary_amounts = ["0.10"] * 9 + ["9999999999.99"]
    long_tail_amounts = ["1.00"] * 30 + [str(4**power) for power in range(2, 16)]
    return [
        *(
            make_row(-1, i, amount, store_name="On the bound")
            for i, amount in enumerate(boundary_amounts)
        ),
        *(
            make_row(-2, i, amount, store_name="Ever further", zip_code="true")
            for i, amount in enumerate(long_tail_amounts)
        ),
        *(
            make_row(
                -3,
                5,
                "0.10",
                store_name="${it's}\\",
                sale_date="0001-01-01",
                zip_code="-0.5",
            )
            for _ in range(30)
        ),
        make_row(-(2**60) - 1, 1, "1.00", store_name="Far back"),
        make_row(-4, 0, None, **dict.fromkeys(set(make_sale(0)) - {"sale_amount"})),
        make_row(
            -5,
            300,
            "-1.00",
            bottles_sold=-2147483648,
            volume_sold=Decimal("-0.10"),
            sale_date="2019-02-30",
        ),
    ]


def _build_history_rows() -> list[dict]:
    start = datetime(2022, 10, 1)
    series = {
        1: [0, 0, 5, 10, 20.000001, NAN, 10, None, INF, 4.99, -1, -3, 0, -2, 8],
        2: [0.1] * 40,
        3: [None, NAN],
        4: [-4, -1, 3, 100, 7, 1.5, 0.74, 0.75],
    }
    records = [
        {
            "dataset_id": dataset_id,
            "batch_time": start + timedelta(days=day),
            "field_name": "*",
            "metric_name": "Size",
            "metric_value": value,
            "accepted": day % 4 != 1,
            "saved_at": start + timedelta(days=day, hours=1),
        }
        for dataset_id, values in series.items()
        for day, value in enumerate(values)
    ]
    correction = {
        "saved_at": start + timedelta(days=90),
        "accepted": False,
        "metric_value": None,
    }
    return [*records, *records[:3], records[2] | correction, records[-1] | correction]


def _build_scalar_state_rows() -> list[dict]:
    def make_state(
        dataset_id: int, day: int, n: int, mean: float | None, m2: float | None
    ) -> dict:
        key = {
            "dataset_id": dataset_id,
            "batch_time": datetime(2022, 1, 1) + timedelta(days=day),
        }
        counts = {
            "field_name": "sale_amount",
            "n_rows": n,
            "n_present": n,
            "n_negative": 0,
        }
        return (
            key
            | counts
            | {"min_value": mean, "max_value": mean, "mean_value": mean, "m2": m2}
        )

    return [
        *(
            make_state(1, day, 3 * 10**9 + day, 1e12 + day / 1024, 0.0)
            for day in (0, 27, 28, 28)
        ),
        *(make_state(2, day, 3 + day, 0.1, 0.0) for day in range(5)),
        make_state(3, 0, 0, None, None),
        *(
            make_state(4, 0, 5, NAN, 1.0),
            make_state(4, 1, 5, 2.0, None),
            make_state(4, 2, 5, 4.0, 20.0),
        ),
    ]


def _build_frequency_state_rows() -> list[dict]:
    columns = ["dataset_id", "batch_time", "field_name", "field_value", "n_rows"]
    return [
        dict(zip(columns, [dataset_id, datetime(2022, 1, day), *value_count]))
        for dataset_id, day, *value_count in [
            *(
                (1, 1, "invoice_no", "a", 1),
                (1, 1, "invoice_no", "b", 1),
                (1, 1, "invoice_no", "b", 1),
            ),
            *(
                (1, 2, "invoice_no", "b", 1),
                (1, 2, "invoice_no", "", 1),
                (5, 1, "invoice_no", "a", 0),
            ),
            (6, 1, "store_name", "a", 2**33),
        ]
    ]


def _rules() -> list[dict]:
    rules = [
        ("Mixed", "Error", "size", "no such field", None, None, None),
        ("Mixed", "Notice", "median", "sale_amount", None, 0, None),
        ("Broken", "Warning", "pattern", "zip_code", "a)(b", 0, None),
        ("Broken", "Warning", "pattern", "zip_code", None, 0, None),
        ("Broken", "Warning", "pattern", "item_number", "[0-9]+", 0, None),
        ("Broken", "Warning", "mean", "store_name", None, None, None),
        ("Broken", "Warning", "completeness", "batch_id", None, None, None),
        ("it's", "Warning", "pattern", "zip_code", r"true|\d+", 1, 1),
        ("it's", "Warning", "mean", "sale_amount", None, 0.1, 0.1),
        ("it's", "Warning", "uniqueness", "sale_amount", None, 0.5, INF),
    ]
    columns = [
        "check_name",
        "check_level",
        "rule_kind",
        "field_name",
        "regex_text",
        "lower_bound",
        "upper_bound",
    ]
    return [
        {"rule_id": 100 + i} | dict(zip(columns, rule)) for i, rule in enumerate(rules)
    ]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    return {
        "sales_feed": _build_feed_rows(),
        "feed_batches": [
            {
                "batch_id": 0,
                "folder_year": 2019,
                "file_name": "f",
                "received_at": datetime(2020, 4, 29),
            }
        ],
        "csv_lines": _build_csv_line_rows(),
        "sales_ledger": _build_ledger_rows(),
        "metric_history": _build_history_rows(),
        "scalar_states": _build_scalar_state_rows(),
        "frequency_states": _build_frequency_state_rows(),
        "check_rules": _rules(),
        "orders": [
            {"o_orderkey": -1 - i, "o_totalprice": p}
            for i, p in enumerate([NAN, -NAN, INF, 0.0, -0.0, None])
        ],
        "lineitem": [{"l_orderkey": -1}, {"l_orderkey": -1}],
        "documents": [
            {"doc_id": -1 - i, "text": "x" * 100 + suffix}
            for i, suffix in enumerate("aab")
        ],
    }


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    edge_case_rows = _build_edge_case_rows()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
