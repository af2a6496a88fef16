"""Helpers for writing synthetic sales records as CSV input for the jobs."""

import csv
import json
from pathlib import Path

from batchgate.plans.sales import SALES_CONTRACT
from tests.odd_tables import make_sale


def make_sales(start: int, count: int, **overrides) -> list[dict]:
    return [make_sale(number, **overrides) for number in range(start, start + count)]


def write_delivery(
    path: Path, records: list[dict], headers: list[str] = SALES_CONTRACT.headers
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [headers, *(record.values() for record in records)]
        )
    return str(path)


def write_backlog(directory: Path, batches: dict[int, list[dict]]) -> str:
    for batch_id, records in batches.items():
        write_delivery(directory / f"batch_id={batch_id}" / "sales.csv", records)
    return str(directory)


def read_report(metrics_path: str, name: str) -> list[dict]:
    part_files = Path(metrics_path, f"{name}.json").glob("part-*")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def get_file_mtimes(*directories: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for directory in directories
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
