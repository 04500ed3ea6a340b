"""Tests that job results are unchanged when executor failures repeatedly drop shuffle output."""

import pytest

from galleria.plans.generation.orders import build_orders
from galleria.plans.migration.migrate import migrate_to_tenants
from galleria.plans.quality.duplicates import customer_identity_groups
from tests.lost_executors import losing_the_executor
from tests.support import assert_matches_sql, get_reference_sql, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("job", [migrate_to_tenants, customer_identity_groups])
def test_results_match_reference_sql_after_executor_loss(spark, messy_shop, job):
    with losing_the_executor(spark):
        assert_matches_sql(job(spark, messy_shop), messy_shop, get_reference_sql(job))


def test_generated_orders_are_deterministic_after_executor_loss(spark, messy_shop):
    expected = collect_sorted_tuples(build_orders(spark, messy_shop))
    with losing_the_executor(spark):
        assert collect_sorted_tuples(build_orders(spark, messy_shop)) == expected
