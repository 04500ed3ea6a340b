"""Run each source-only job on each dataset and compare with its DuckDB reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from galleria.jobs import JOBS
from tests.support import (
    FORBIDDEN_OPERATORS,
    assert_same_table,
    requires_only_source,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

DATASETS = ("messy_shop", "medium_shop", "empty_shop")
PER_TABLE_JOB_ROW_COUNTS = {"check_table_ids": 10, "build_sample_shop": 8}
SOURCE_ONLY_JOB_NAMES = [
    name for name, job in JOBS.items() if requires_only_source(job)
]


def get_documented_columns(job_name):
    lines = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().splitlines()
    (line,) = (line for line in lines if line.startswith(f"| `{job_name}` |"))
    return line.split("|")[-2].strip().split(", ")


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run all selected cases concurrently; each future returns the rows and the physical plan."""

    def run_job(name, folder):
        result_df = JOBS[name](spark.newSession(), folder)
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, data_set): pool.submit(run_job, name, request.getfixturevalue(data_set))
        for name, data_set in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SOURCE_ONLY_JOB_NAMES)
@pytest.mark.parametrize("data_set", DATASETS)
def test_job_output_and_plan(request, runs, name, data_set):
    rows, plan = runs[name, data_set].result()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    assert rows.column_names == get_documented_columns(name)
    assert rows.num_rows or data_set == "empty_shop"
    assert rows.num_rows == PER_TABLE_JOB_ROW_COUNTS.get(name, rows.num_rows)
    if sql := get_reference_sql(JOBS[name]):
        assert_same_table(rows, run_sql(request.getfixturevalue(data_set), sql))


def test_only_replay_sampling_approximate_and_ml_jobs_lack_reference_sql():
    exempt_prefixes = ("approx_", "build_", "sample", "predict_")
    assert [
        name
        for name in SOURCE_ONLY_JOB_NAMES
        if not get_reference_sql(JOBS[name]) and not name.startswith(exempt_prefixes)
    ] == [
        "apply_write_log",
        "spread_labels_randomly",
        "balanced_tenant_split",
        "derive_stock",
        "recommend_products",
        "segment_customers",
        "forecast_tenant_orders",
    ]
