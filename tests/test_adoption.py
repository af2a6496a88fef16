"""Tests for adopting externally written output into a dataset. All sales data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from batchgate import MissingColumns
from batchgate.jobs.adoption import adopt_existing_batches
from batchgate.plans.sales import FIELDS, SALES_CONTRACT, STRICT_INCREMENTAL_PLAN
from batchgate.runtime.frames import create_local_df
from batchgate.sources.ownership import OutputMismatchError, OutputOwnership
from tests.deliveries import get_file_mtimes, make_sales
from tests.support import rows

PLAN = replace(STRICT_INCREMENTAL_PLAN, profile=False)


def write_external_output(dataset, batches: dict[int, list[dict]]) -> None:
    schema = ", ".join(["batch_id bigint", *(f"{name} string" for name in FIELDS)])
    records = [
        (batch_id, *record.values())
        for batch_id, records in batches.items()
        for record in records
    ]
    typed_df = SALES_CONTRACT.to_headers(
        SALES_CONTRACT.parse(create_local_df(dataset.spark, schema, records))
    )
    typed_df.coalesce(1).write.parquet(dataset.output_path, partitionBy="batch_id")


def test_latest_claim_takes_exclusive_output_ownership(spark, tmp_path):
    first, second = (
        OutputOwnership(spark, str(tmp_path / "output"), str(tmp_path / name))
        for name in ("first", "second")
    )
    first.verify(has_published=False)
    with pytest.raises(OutputMismatchError, match="not where"):
        first.verify(has_published=True)
    for owner, non_owner in [(first, second), (second, first)]:
        owner.claim()
        owner.verify(has_published=True)
        with pytest.raises(OutputMismatchError, match="another dataset"):
            non_owner.verify(has_published=False)
    assert not first.contents()


def test_failed_adoption_writes_no_metrics(spark, dataset, tmp_path):
    assert adopt_existing_batches(dataset).isEmpty()
    spark.range(1).write.parquet(f"{dataset.output_path}/batch_id=1")
    with pytest.raises(MissingColumns):
        adopt_existing_batches(dataset)
    OutputOwnership(spark, dataset.output_path, str(tmp_path / "other")).claim()
    with pytest.raises(OutputMismatchError, match="taken over"):
        adopt_existing_batches(dataset)
    Path(dataset.output_path, "loose.parquet").touch()
    with pytest.raises(OutputMismatchError, match="loose.parquet"):
        adopt_existing_batches(dataset, take_over=True)
    assert not get_file_mtimes(dataset.metrics_path)
