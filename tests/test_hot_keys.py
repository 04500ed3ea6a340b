"""Tests that hot keys do not overload a single task, using one job per skew mitigation strategy."""

import json
import subprocess
import sys
from pathlib import Path

JOBS = (
    "scope_stock",
    "order_tenant_conflicts",
    "category_sales_rollup",
    "products_bought_together",
    "customer_email_history",
    "customer_identity_groups",
    "quarantine_dump_lines",
    "recent_orders",
    "stream_stock_levels",
    "sample_customers_per_tenant",
    "onboard_dump_as_tenant",
    "migrate_to_tenants",
    "balanced_tenant_split",
    "check_foreign_keys",
)


def test_hot_keys_are_distributed_across_tasks(tmp_path):
    command = [sys.executable, "-m", "tests.hot_keys", str(tmp_path), *JOBS]
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(command, cwd=repo_root, capture_output=True, text=True)
    assert result.returncode == 0, result.stderr[-2_000:]
    skew_by_job = json.loads(result.stdout.splitlines()[-1])
    assert skew_by_job.pop("plain_window")
    assert skew_by_job == dict.fromkeys(JOBS, [])
