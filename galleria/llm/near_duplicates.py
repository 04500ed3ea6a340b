"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join is size-aware (Deng, Tao and Li, SIGMOD 2018). With shingles ordered rarest first, two
similar sets share two shingles within their *prefixes*. Sets with a small prefix enumerate its
2-subsets and are equi-joined on them. Sets with a large prefix scan the posting lists of its
shingles and count co-occurrences. The boundary between the two minimizes the estimated total cost.

Identical sets are collapsed before the join, so exact duplicates never expand into all pairs.
Posting lists are bucketed by set size (the ``shelf`` column), so a set probes only buckets that
can contain a match, and large buckets are salted. When only groups are needed, members of a long
posting list are first compared with one representative, its *hub*. The join then skips pairs that
are already connected, which does not affect the resulting groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.functions.draws import DEFAULT_SEED, SeededRandom
from galleria.llm.corpus import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    pack_with_row_key,
    checkpoint,
    checkpoint_with_metrics,
    unpack_rows,
    text_or_empty,
)
from galleria.llm.shingles import build_ordered_shingle_sets
from galleria.operators.frames import aliased_columns
from galleria.operators.graphs import MAX_EDGES_PER_TASK, connected_components
from galleria.operators.joins import attach, splittable
from galleria.operators.ordering import first_row_per_group

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
LONG_LIST = 16
SETS_PER_SALT = 16_384

# Shuffling one subset costs about as much as scanning this many posting list entries.
SUBSET_COST = 4

_SUBSET_SIZE = 2
# A prefix of up to 2**t shingles is in tier t. Prefixes beyond the last tier always count as large.
_TIERS = range(1, 7)


class JaccardJoinResult(NamedTuple):
    """All matches in a corpus. Rows with identical sets form a *class*, keyed by its lowest doc_id.

    ``members`` has doc_id, n_shingles, class_id and n_links for each row; n_links counts the other
    rows it matches, including exact duplicates. ``pairs`` has class_a, class_b, overlap and
    similarity, with one row per pair of matching classes and the lower class first.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> JaccardJoinResult:
    """Find all near-duplicate pairs in ``docs``.

    Shingling and edge cases are handled as in ``near_duplicate_groups``. The cost grows with the
    number of pairs, so it is quadratic in the size of a cluster of similar but distinct texts.
    Use ``near_duplicate_groups`` to avoid that cost when only the groups are needed.
    """
    _, members, sets = corpus = _collapse_exact_duplicates(
        pack_with_row_key(docs), words, percent
    )
    prefixes = _build_prefixes(sets, percent).withColumns(
        _singleton_component_columns()
    )
    edges = checkpoint(
        _verify_candidate_pairs(
            _size_filtered_pairs(prefixes, percent), sets, percent, "first", "copies"
        )
    )
    overlap = F.col("overlap")
    pairs = edges.select(
        _key_to_doc_id(F.least("a_first.key", "b_first.key")).alias("class_a"),
        _key_to_doc_id(F.greatest("a_first.key", "b_first.key")).alias("class_b"),
        overlap,
        (overlap / (F.col("a_size") + F.col("b_size") - overlap)).alias("similarity"),
    )

    endpoints = edges.selectExpr("stack(2, a, b_copies, b, a_copies) AS (id, partners)")
    match_counts = endpoints.groupBy("id").agg(F.sum("partners").alias("partners"))
    n_links = F.col("copies") - 1 + F.zeroifnull("partners")
    classes = sets.join(match_counts, "id", "left").select(
        "digest", "first", *aliased_columns(n_links=n_links)
    )
    duplicate_count = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
    row_stats = corpus.per_row(members.join(classes, "digest", "left")).select(
        *aliased_columns(doc_id=_key_to_doc_id(F.col("key")), n_shingles="size"),
        _key_to_doc_id(F.coalesce("first.key", "key")).alias("class_id"),
        F.coalesce("n_links", duplicate_count).alias("n_links"),
    )
    return JaccardJoinResult(row_stats, pairs)


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document's shingle set contains its distinct word n-grams of length ``words``, with A to Z
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Two
    documents match if their Jaccard similarity is at least ``percent`` percent, and
    ``component_id`` is the lowest doc_id in the connected component.

    A text that is null or has no words matches nothing. Rows that share a doc_id are each compared
    by their own text. ``component_id`` is null only if every doc_id in the group is null.
    """
    corpus = _collapse_exact_duplicates(pack_with_row_key(docs), words, percent)
    groups = corpus.per_row(_assign_duplicate_groups(corpus, percent))
    doc_id, component_id = (
        _key_to_doc_id(F.col(name)) for name in ("key", "first.key")
    )
    return groups.select(
        *aliased_columns(doc_id=doc_id, n_shingles="size", component_id=component_id)
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the lowest doc_id, unchanged."""
    rows = pack_with_row_key(docs)
    groups = _assign_duplicate_groups(
        _collapse_exact_duplicates(rows, words, percent), percent
    )
    canonical_keys = checkpoint(
        groups.filter(F.struct(*ROW_KEY) == F.col("first")).select(*ROW_KEY, "copies")
    )
    unique_rows = rows.join(canonical_keys.filter("copies = 1"), ROW_KEY, "semi")
    return unpack_rows(
        unique_rows.unionByName(
            _deduplicate_by_key(rows, checkpoint(canonical_keys.filter("copies > 1")))
        )
    )


def cheapest_boundary(subset_counts: Sequence[int], scan_counts: Sequence[int]) -> int:
    """Return how many tiers should enumerate subsets, given per-tier subset and scan counts."""
    cost_deltas = (
        SUBSET_COST * n_subsets - n_scanned
        for n_subsets, n_scanned in zip(subset_counts, scan_counts)
    )
    costs = list(accumulate(cost_deltas, initial=0))
    return costs.index(min(costs))


def _key_to_doc_id(key: Column) -> Column:
    return F.nullif(key, F.lit(NULL_ID_SENTINEL))


class _DeduplicatedCorpus(NamedTuple):
    """A corpus checkpointed at three levels of granularity.

    ``keys`` has the key of every row. ``members`` has one row per distinct key, with its shingle
    set and row count (``copies``). ``sets`` has the distinct sets that may match another key's set,
    each with an ``id``, its lowest key (``first``) and the total ``copies`` of its members.
    """

    keys: DataFrame
    members: DataFrame
    sets: DataFrame

    def per_row(self, member_results: DataFrame) -> DataFrame:
        return self.keys.join(member_results, ROW_KEY)


def _collapse_exact_duplicates(
    rows: DataFrame, words: int, percent: int
) -> _DeduplicatedCorpus:
    if not (50 < percent <= 100 and words > 0):
        raise ValueError(
            "Shingles need a word, and the similarity must be above 50 percent"
        )
    texts = rows.select(
        *ROW_KEY, text_or_empty("row.text").cast("binary").alias("data")
    )
    keys, metrics = checkpoint_with_metrics(
        texts.select(*ROW_KEY, F.length("data").alias("bytes")), bytes=F.sum("bytes")
    )
    duplicate_keys = checkpoint(
        keys.groupBy(*ROW_KEY).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    deduplicated = texts.join(duplicate_keys, ROW_KEY, "anti").unionByName(
        _deduplicate_by_key(texts, duplicate_keys)
    )
    members = checkpoint(
        build_ordered_shingle_sets(deduplicated, metrics["bytes"] or 0, words, percent)
    )
    members = members.join(duplicate_keys, ROW_KEY, "left").fillna(1, ["copies"])

    by_digest = members.filter(F.col("shared").isNotNull()).groupBy("digest", "size")
    min_key = F.min(F.struct(*ROW_KEY))
    sets = by_digest.agg(
        *aliased_columns(
            first=min_key, shared=F.first("shared"), copies=F.sum("copies")
        )
    )
    return _DeduplicatedCorpus(
        keys,
        members,
        checkpoint(sets.withColumn("id", F.monotonically_increasing_id())),
    )


def _deduplicate_by_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pick one row for each of ``keys``, deterministically. Each task shuffles only its own pick."""
    content_hash = F.xxhash64(F.struct("*").cast("string"))
    return first_row_per_group(
        splittable(rows.join(keys, ROW_KEY, "semi")), ROW_KEY, [content_hash]
    )


def _assign_duplicate_groups(corpus: _DeduplicatedCorpus, percent: int) -> DataFrame:
    """Return each member's key, set size and copies, plus its group's lowest key as ``first``."""
    _, members, sets = corpus

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(pairs, sets, percent).select("a", "b")

    prefixes = _build_prefixes(sets, percent)
    edges, hub_metrics = checkpoint_with_metrics(
        verify_pairs(_hub_candidate_pairs(prefixes, percent))
    )
    candidates = _size_filtered_pairs(
        _with_components(prefixes, edges, hub_metrics["rows"]), percent
    )
    edges, edge_metrics = checkpoint_with_metrics(verify_pairs(candidates).union(edges))

    components = _with_components(
        sets.select("id", "digest", "first"), edges, edge_metrics["rows"]
    )
    canonical_keys = components.groupBy("component").agg(F.min("first").alias("first"))
    canonical_keys = components.select("digest", "component").join(
        splittable(canonical_keys), "component"
    )
    canonical_key = F.coalesce("first", F.struct(*ROW_KEY)).alias("first")
    return members.join(canonical_keys, "digest", "left").select(
        *ROW_KEY, "size", "copies", canonical_key
    )


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's prefix: its rarest shared shingles, two of which any similar set contains."""
    min_overlap = F.expr(f"(size * {percent} + 99) div 100")
    prefix = F.slice(
        "shared", 1, (F.size("shared") - min_overlap + _SUBSET_SIZE).cast("int")
    )
    tier = F.least(F.ceil(F.log2(F.size("prefix"))), F.lit(_TIERS.stop))
    prefixes = sets.select(
        "id", "size", *aliased_columns(n_shared=F.size("shared"), prefix=prefix)
    )
    return prefixes.filter(F.col("n_shared") >= _SUBSET_SIZE).withColumn("tier", tier)


def _build_postings(prefixes: DataFrame, percent: int) -> DataFrame:
    """Explode each prefix into one row per shingle, in the ``signature`` column.

    ``reach`` is the positional filter bound: the largest size a similar set can have if this is
    the second shingle the two sets share, given how many shingles remain after it.
    """
    max_overlap = f"(n_shared - place + {_SUBSET_SIZE - 1})"
    max_match_size = F.expr(f"{max_overlap} * {100 + percent}L div {percent} - size")
    postings = prefixes.select("*", F.posexplode("prefix").alias("place", "signature"))
    return postings.withColumn("reach", max_match_size)


def _build_pair_postings(prefixes: DataFrame, percent: int) -> DataFrame:
    """Like ``_build_postings``, but with one signature per pair of shingles in a prefix."""
    pairs = _build_postings(prefixes, percent).withColumn(
        "earlier", F.explode(F.slice("prefix", 1, F.col("place")))
    )
    return pairs.withColumn("signature", F.xxhash64("earlier", "signature"))


def _hub_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair each member of a long posting list with the hub, which has the fewest rarer shingles."""
    postings = _build_postings(prefixes, percent).select(
        "signature", "id", "size", "reach"
    )
    hub_score = (F.col("reach") - _SUBSET_SIZE) / F.col("size")
    list_stats = postings.groupBy("signature").agg(
        *aliased_columns(n=F.count("*"), b=F.max_by("id", hub_score))
    )
    hubs = splittable(list_stats.filter(F.col("n") >= LONG_LIST))
    return (
        postings.join(hubs, "signature")
        .selectExpr("id AS a", "b")
        .filter("a != b")
        .distinct()
    )


def _size_filtered_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the pairs ``(a, b)`` from different components whose prefixes share two shingles."""

    def checkpoint_with_costs(
        rows: DataFrame, tier_col: str, cost_col: str
    ) -> tuple[DataFrame, list[int]]:
        tier_sums = {
            f"tier{n}": F.expr(f"sum(IF({tier_col} = {n}, {cost_col}, 0))")
            for n in _TIERS
        }
        rows, metrics = checkpoint_with_metrics(rows, **tier_sums)
        return rows, [metrics[name] or 0 for name in tier_sums]

    posting_lists, subset_counts = checkpoint_with_costs(
        _build_posting_lists(_build_postings(prefixes, percent)),
        "shelf.tier",
        "subsets",
    )
    probes, scan_counts = checkpoint_with_costs(
        _build_probes(posting_lists), "tier", "shelved"
    )
    boundary = cheapest_boundary(subset_counts, scan_counts)

    cooccurrences = _probe_posting_lists(
        probes.filter(F.col("tier") > boundary), posting_lists
    )
    pairs = (
        cooccurrences.groupBy("a", "b")
        .count()
        .filter(F.col("count") >= _SUBSET_SIZE)
        .drop("count")
    )
    if boundary:
        small_prefixes = prefixes.filter(F.col("tier") <= boundary).join(
            posting_lists, "id", "semi"
        )
        subset_lists = checkpoint(
            _build_posting_lists(_build_pair_postings(small_prefixes, percent))
        )
        pairs = pairs.union(
            _probe_posting_lists(_build_probes(subset_lists), subset_lists).distinct()
        )
    return pairs


def _build_posting_lists(postings: DataFrame) -> DataFrame:
    """Keep posting lists that span components, flagging each list's largest one as ``settled``.

    Two settled components would never be compared, so ties must break the same way on task retry.
    """
    weight = F.col("component_size") + SeededRandom(DEFAULT_SEED, "component").uniform(
        "tie"
    )
    list_stats = postings.groupBy("signature").agg(
        F.max_by("component", weight).alias("largest"),
        F.ceil(F.count("*") / SETS_PER_SALT).alias("salts"),
        (F.min("component") != F.max("component")).alias("spans"),
    )
    bucket = F.struct(
        "size", "tier", (F.col("component") == F.col("largest")).alias("settled")
    )
    entries = postings.withColumn("subsets", (F.size("prefix") - 1) / 2).drop("prefix")
    return entries.join(splittable(list_stats.filter("spans")), "signature").select(
        "signature",
        "id",
        "component",
        "reach",
        "subsets",
        "salts",
        bucket.alias("shelf"),
    )


def _build_probes(posting_lists: DataFrame) -> DataFrame:
    """Pair each posting not flagged ``settled`` with the buckets of its list that may match it."""
    buckets = posting_lists.groupBy("signature", "shelf").agg(
        *aliased_columns(shelved=F.count("*"), longest_reach=F.max("reach"))
    )
    probe_side = posting_lists.filter(~F.col("shelf.settled")).withColumnRenamed(
        "shelf", "own"
    )
    probes = probe_side.join(splittable(buckets), "signature").filter(
        "shelf.size <= reach AND own.size <= longest_reach AND (shelf != own OR shelved > 1)"
        " AND (shelf.settled OR shelf.size <= own.size)"
    )
    probe_columns = aliased_columns(
        a="id", a_component="component", a_size=F.col("own.size")
    )
    tier = F.greatest("own.tier", "shelf.tier").alias("tier")
    return probes.select("signature", "shelf", "shelved", "salts", tier, *probe_columns)


def _probe_posting_lists(probes: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Return a row ``(a, b)`` for each list in which two unconnected sets pass the size filter."""
    salted_probes = probes.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salted_postings = posting_lists.withColumn(
        "salt", F.pmod(F.xxhash64("id"), "salts")
    )
    cooccurrences = salted_probes.join(
        salted_postings, ["signature", "shelf", "salt"]
    ).filter(
        "a_component != component AND a_size <= reach"
        " AND (shelf.settled OR shelf.size < a_size OR id < a)"
    )
    return cooccurrences.selectExpr("least(a, id) AS a", "greatest(a, id) AS b")


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int, *carried: str
) -> DataFrame:
    """Keep pairs whose full sets are similar, adding overlap, sizes and the ``carried`` columns."""
    for side in "ab":
        columns = {f"{side}_{name}": name for name in ("size", "shared", *carried)}
        pairs = attach(pairs, side, sets, "inner", **columns)
    overlap = F.size(F.array_intersect("a_shared", "b_shared")).cast("bigint")
    is_similar = (100 + percent) * overlap >= percent * (
        F.col("a_size") + F.col("b_size")
    )
    return (
        pairs.filter(is_similar)
        .withColumn("overlap", overlap)
        .drop("a_shared", "b_shared")
    )


def _singleton_component_columns() -> dict[str, Column]:
    """Return the default component columns for a set with no known matches."""
    return {"component": F.col("id"), "component_size": F.lit(1)}


def _with_components(sets: DataFrame, edges: DataFrame, edge_count: int) -> DataFrame:
    """Add ``component`` and ``component_size`` to each set and checkpoint the result."""
    num_partitions = edge_count // MAX_EDGES_PER_TASK + 1
    joined = sets.join(
        connected_components(edges.coalesce(num_partitions)), "id", "left"
    )
    defaults = _singleton_component_columns().items()
    return checkpoint(
        joined.withColumns(
            {name: F.coalesce(name, default) for name, default in defaults}
        )
    )
