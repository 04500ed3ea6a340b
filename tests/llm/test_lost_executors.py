"""Tests that operators return the same results when their shuffle output is repeatedly lost."""

import pytest

from galleria.llm import queries
from tests.lost_executors import losing_the_executor
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SHUFFLE_QUERIES = [
    queries.repeated_passages,
    queries.near_duplicates,
    queries.similar_embeddings,
    queries.archive_pages,
    queries.source_mix,
]


@pytest.mark.parametrize("report", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_executor_loss(spark, small_shop, report):
    expected = collect_sorted_tuples(report(spark, small_shop))
    with losing_the_executor(spark):
        assert collect_sorted_tuples(report(spark, small_shop)) == expected
