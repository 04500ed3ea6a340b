"""Tests for Hilbert curve indexing and for nearest neighbor search against brute force."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from galleria.llm import neighbors
from galleria.llm.hilbert import hilbert_index
from galleria.llm.queries import similar_embeddings
from tests.support import stored, collect_sorted_tuples


def embeddings(spark, vectors, ids=None):
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    return spark.createDataFrame(table.append_column("vector", ids)).repartition(3)


def compute_recall(rows, vectors, k):
    """Return recall@k, also asserting that each query has ``k`` ranked results with exact scores."""
    vectors = np.array(vectors, np.float32).astype(float)
    hits = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ground_truth = [
            n for n in np.lexsort((np.arange(len(scores)), -scores)) if n != query_id
        ][:k]
        retrieved = [row[1:] for row in rows if row[0] == query_id]
        assert [rank for rank, _, _ in retrieved] == list(range(1, k + 1))
        assert retrieved == sorted(retrieved, key=lambda hit: (-hit[2], hit[1]))
        assert all(
            score == pytest.approx(scores[n], rel=1e-12) for _, n, score in retrieved
        )
        hits += [n in ground_truth for _, n, _ in retrieved]
    return np.mean(hits)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_similar_embeddings_query_recall(spark, medium_shop):
    vectors = [row["embedding"] for row in stored(medium_shop, "embeddings")]
    assert (
        compute_recall(
            collect_sorted_tuples(similar_embeddings(spark, medium_shop)), vectors, 20
        )
        >= 0.9
    )


def test_recall_on_clusters_with_varying_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=9000)]
    vectors = (vectors + 0.2 * rng.normal(size=(9000, 24))) * rng.uniform(
        0.9, 1, (9000, 1)
    )
    vectors[::3] = vectors[0]
    widths = []
    original_width_for = neighbors._width_for
    monkeypatch.setattr(
        neighbors,
        "_width_for",
        lambda *args: widths.append(original_width_for(*args)) or widths[0],
    )
    embeddings_df = embeddings(spark, vectors.tolist())
    result_df = neighbors.nearest_neighbors(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 10
    )
    assert compute_recall(collect_sorted_tuples(result_df), vectors, 10) >= 0.9
    assert widths[0] < 150


def test_handles_invalid_vectors_ties_and_too_few_candidates(spark):
    vectors = [
        [1, 0],
        [2, 0],
        [2, 0],
        [-1],
        None,
        [0, 0],
        [None, 1],
        [math.nan, 1],
        [math.inf],
        [],
    ]
    embeddings_df = embeddings(
        spark, [*vectors, [9, 9], [2, 0]], ids=[*range(10), None, 2]
    )
    result_df = neighbors.nearest_neighbors(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 5)"), 20
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, -1),
    ]
    for index_df, queries_df in [
        (embeddings_df.limit(0), embeddings_df),
        (embeddings_df, embeddings_df.limit(0)),
    ]:
        empty_df = neighbors.nearest_neighbors(index_df, queries_df, 20)
        assert empty_df.count() == 0 and empty_df.dtypes == result_df.dtypes


def test_results_are_independent_of_number_of_passes(spark, monkeypatch):
    tied_vectors = np.random.default_rng(2).integers(-2, 3, size=(1500, 6))
    embeddings_df = embeddings(spark, tied_vectors.tolist())
    results = []
    for curves_per_pass in (4, 1):
        monkeypatch.setattr(neighbors, "CURVES_PER_PASS", curves_per_pass)
        result_df = neighbors.nearest_neighbors(
            embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 10, curves=4
        )
        results.append(collect_sorted_tuples(result_df))
    assert (
        results[0] == results[1] and compute_recall(results[0], tied_vectors, 10) >= 0.9
    )
