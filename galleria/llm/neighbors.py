"""Approximate nearest neighbor search by inner product, using shifted Hilbert curves.

Vectors and queries are range-partitioned together by their key on each curve to assign ranks.
On every curve, a query is compared with the vectors in a window of ranks around it, and the top
hits of all windows are merged by exact score. The window width is calibrated on a sample of
queries answered by brute force: it is the smallest width that reaches the target recall.

Ranks are split into fixed-size pages, so dense regions do not cause task skew. Identical vectors
are capped at the number that can appear in a result, and identical queries are searched once.

Each pass searches a few curves and checkpoints the top hits so far, so shuffle files hold only
that many copies of the vectors at once. Later passes prune candidates that cannot beat those hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.functions.draws import DEFAULT_SEED, SeededRandom
from galleria.llm.arrays import Batches, ranges
from galleria.llm.corpus import checkpoint, checkpoint_with_metrics
from galleria.llm.hilbert import HilbertCurves
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import splittable
from galleria.operators.ordering import top_n_per_group, add_row_numbers

CURVES = 12
CURVES_PER_PASS = 3
RECALL = 0.95
FITTING_VECTORS = 2000
TRIAL_QUERIES = 200

_PAGE_SIZES = (64, 4096)
_QUERIES_PER_PRODUCT = 256
_HITS = "search_id bigint, vec_id bigint, score double"


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    curves: int = CURVES,
    recall: float = RECALL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each query.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. A query never matches its own id. The score is the inner product in
    double precision, and ties go to the smaller id. The curves are fitted on ``FITTING_VECTORS``
    vectors, and ``recall`` is measured on ``TRIAL_QUERIES`` queries.

    Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or
    non-finite component. Shorter vectors are treated as zero-padded. Rows that share an id are
    deduplicated by keeping the greatest vector.
    """
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    indexed, metrics = checkpoint_with_metrics(
        top_n_per_group(_get_valid_vectors(vectors), ["vector"], ["id"], k + 1).drop(
            "place"
        ),
        radius=F.sqrt(F.max(squared_norm)),
        dimension=F.max(F.size("vector")),
    )
    if not metrics["rows"]:
        return indexed.selectExpr(
            "id AS query_id", "1 AS rank", "id AS vec_id", "0D AS score"
        )
    valid_queries = checkpoint(_get_valid_vectors(queries))
    unique_queries = checkpoint(
        valid_queries.groupBy("vector").agg(F.min("id").alias("id"))
    )

    def sample(rows: DataFrame, size: int) -> pa.Table:
        return (
            rows.orderBy(SeededRandom(seed, "id").bits("sample")).limit(size).toArrow()
        )

    dimension = metrics["dimension"]
    fit_sample = _to_matrix(sample(indexed, FITTING_VECTORS), dimension)
    ranks = _compute_curve_ranks(
        indexed,
        unique_queries,
        HilbertCurves.fit(fit_sample, metrics["radius"], curves, seed),
    )
    truth = _brute_force_search(
        indexed, sample(unique_queries, TRIAL_QUERIES), k + 1, dimension
    )
    width = max(_width_for(recall, truth, ranks), 2 * (k + 1))
    points = checkpoint(_with_ranks(indexed, unique_queries, ranks))
    hits = truth.limit(0)
    for curve_batch in batched(range(curves), CURVES_PER_PASS):
        new_hits = _search_windows(
            _with_score_thresholds(points, hits, k + 1),
            curve_batch,
            width,
            k + 1,
            dimension,
        )
        hits = checkpoint(_top_k_hits(new_hits.unionByName(hits), k + 1))

    valid_queries = valid_queries.join(
        unique_queries.withColumnRenamed("id", "search_id"), "vector"
    )
    query_hits = valid_queries.select(
        *aliased_columns(query_id="id"), "search_id"
    ).join(splittable(hits), "search_id")
    order = [F.desc("score"), "vec_id"]
    ranked = top_n_per_group(
        query_hits.filter("query_id != vec_id"), ["query_id"], order, k
    )
    return ranked.select("query_id", *aliased_columns(rank="place"), "vec_id", "score")


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    is_float32 = dict(rows.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    by_id = rows.filter(is_valid).groupBy(F.col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.max(vector).alias("vector"))


def _compute_curve_ranks(
    indexed: DataFrame, queries: DataFrame, curves: HilbertCurves
) -> DataFrame:
    """Compute the ``rank`` of each vector and query on each curve, sorting only ids and keys."""

    def to_curve_keys(rows: DataFrame, is_query: bool) -> DataFrame:
        def encode_batches(batches: Batches) -> Batches:
            for batch in batches:
                keys_by_curve = curves.keys(
                    _to_matrix(batch, curves.axes.shape[1] - 1), is_query
                )
                for curve, curve_keys in enumerate(keys_by_curve):
                    curve_ids = np.full(len(curve_keys), curve)
                    yield pa.record_batch(
                        {"curve": curve_ids, "key": curve_keys, "id": batch["id"]}
                    )

        schema = "curve bigint, key bigint, id bigint"
        return rows.mapInArrow(encode_batches, schema).withColumn(
            "asks", F.lit(is_query)
        )

    all_keys = to_curve_keys(indexed, False).unionByName(to_curve_keys(queries, True))
    return add_row_numbers(all_keys, ["curve", "key", "id", "asks"], "rank")


def _brute_force_search(
    indexed: DataFrame, sample_queries: pa.Table, k: int, dimension: int
) -> DataFrame:
    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _top_k_inner_products(
                sample_queries,
                np.full(len(sample_queries), -np.inf),
                batch,
                k,
                dimension,
            )

    return _top_k_hits(indexed.mapInArrow(search_batches, _HITS), k)


def _width_for(recall: float, truth: DataFrame, ranks: DataFrame) -> int:
    """Return the smallest window width, in ranks, at which the curves jointly reach ``recall``."""
    query_ranks = ranks.filter("asks").select(
        "curve", *aliased_columns(search_id="id", own_rank="rank")
    )
    vector_ranks = ranks.filter("NOT asks").select(
        "curve", *aliased_columns(vec_id="id"), "rank"
    )
    true_neighbors = truth.filter("search_id != vec_id").join(query_ranks, "search_id")
    by_pair = true_neighbors.join(vector_ranks, ["vec_id", "curve"]).groupBy(
        "search_id", "vec_id"
    )
    distances = by_pair.agg(
        F.min(F.abs(F.col("rank") - F.col("own_rank"))).alias("distance")
    )
    return math.ceil(distances.agg(F.percentile("distance", recall)).first()[0] or 0)


def _with_ranks(indexed: DataFrame, queries: DataFrame, ranks: DataFrame) -> DataFrame:
    """Union vectors and queries (flagged by ``asks``), adding their ``ranks`` in curve order."""
    rank_array = F.sort_array(F.collect_list("rank")).alias("ranks")
    points = indexed.withColumn("asks", F.lit(False))
    points = points.unionByName(queries.withColumn("asks", F.lit(True)))
    return points.join(ranks.groupBy("id", "asks").agg(rank_array), ["id", "asks"])


def _with_score_thresholds(points: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add a pruning threshold, ``bar``, to each query with ``k`` hits: its lowest hit score."""
    thresholds = hits.groupBy(*aliased_columns(id="search_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("bar")
    )
    queries = points.filter("asks").join(thresholds, "id", "left")
    return points.filter("NOT asks").unionByName(queries, allowMissingColumns=True)


def _search_windows(
    points: DataFrame, curves: Sequence[int], width: int, k: int, dimension: int
) -> DataFrame:
    """Replicate each query to the pages its windows overlap and keep its top ``k`` hits per page."""
    page_size = int(np.clip(width, *_PAGE_SIZES))
    rank = F.col("ranks")[F.col("curve")]
    extent = F.when(F.col("asks"), width).otherwise(0)
    page_bounds = (F.floor((rank + sign * extent) / page_size) for sign in (-1, 1))

    def search_page(page: pa.Table) -> pa.Table:
        queries = page.filter(page["asks"])
        candidates = page.filter(pc.invert(page["asks"]))
        thresholds = queries["bar"].fill_null(-math.inf).to_numpy()
        return pa.Table.from_batches(
            _top_k_inner_products(queries, thresholds, candidates, k, dimension)
        )

    paged = points.withColumn("curve", F.explode(F.lit(list(curves)))).select(
        "curve",
        F.explode(F.sequence(*page_bounds)).alias("page"),
        "id",
        "asks",
        "vector",
        "bar",
    )
    return paged.groupBy("curve", "page").applyInArrow(search_page, _HITS)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    unique_hits = hits.groupBy("search_id", "vec_id").agg(F.max("score").alias("score"))
    return top_n_per_group(
        unique_hits, ["search_id"], [F.desc("score"), "vec_id"], k
    ).drop("place")


def _top_k_inner_products(
    queries: pa.Table,
    thresholds: np.ndarray,
    block: pa.Table | pa.RecordBatch,
    k: int,
    dimension: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` among the vectors in ``block`` that reach its score threshold.

    Rounding in a matrix product varies with position. The product is therefore only used to
    shortlist candidates, with a tolerance, and scores are recomputed by summing in component order.
    """
    query_matrix = _to_matrix(queries, dimension)
    vectors = _to_matrix(block, dimension)
    search_ids = queries["id"].to_numpy()
    vec_ids = block["id"].to_numpy()
    for start in range(0, len(query_matrix) + 1, _QUERIES_PER_PRODUCT):
        query_batch = query_matrix[start : start + _QUERIES_PER_PRODUCT]
        products = query_batch @ vectors.T
        cutoffs = thresholds[start : start + _QUERIES_PER_PRODUCT, None].copy()
        if (exceeds_k := np.count_nonzero(products >= cutoffs, axis=1) > k).any():
            cutoffs[exceeds_k] = np.partition(products[exceeds_k], -k, axis=1)[
                :, -k, None
            ]
        tolerance = (
            1e-12
            * abs(query_batch).sum(axis=1, keepdims=True)
            * abs(vectors).max(initial=0)
        )
        rows, columns = np.nonzero(products >= cutoffs - tolerance)
        scores = np.zeros(len(rows))
        for left, right in zip(query_batch.T.copy(), vectors.T.copy()):
            scores += left[rows] * right[columns]
        order = np.lexsort((vec_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        hit_ids = {
            "search_id": search_ids[start + rows[top_k]],
            "vec_id": vec_ids[columns[top_k]],
        }
        yield pa.record_batch({**hit_ids, "score": scores[top_k]})


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Convert the ``vector`` column to a matrix, zero-padded or truncated to ``dimension``."""
    vectors = pa.chunked_array(pa.table(rows)["vector"]).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    flat_indices = ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    matrix.reshape(-1)[flat_indices] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]
