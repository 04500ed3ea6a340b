"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galleria.llm.queries import repeated_passages
from galleria.llm.repeats import drop_repeated_passages, remove_repeats
from galleria.llm.suffix_arrays import longest_previous_factors
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_dicts, stored, collect_sorted_tuples


def brute_force_remove_repeats(texts, length, keep_first):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    occurrences_by_window = defaultdict(list)
    for doc_index, data in enumerate(encoded_texts):
        for start in range(len(data) - length + 1):
            occurrences_by_window[data[start : start + length]].append(
                (doc_index, start)
            )
    removal_masks = [np.zeros(len(data), bool) for data in encoded_texts]
    for occurrences in occurrences_by_window.values():
        for doc_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            removal_masks[doc_index][start : start + length] = True
    for data, mask in zip(encoded_texts, removal_masks):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield spans, np.frombuffer(data, np.uint8)[~mask].tobytes()


def texts_with_repeats():
    rng = random.Random(5)
    passages = [generate_text(seed, rng.randrange(2, 30)) for seed in range(12)]
    texts = [None, "", "short", "a" * 5000, "ab" * 300, "äö😀" * 40, "äö😀" * 3 + "äü"]
    texts += ["".join(rng.choices("ab", weights=(9, 1), k=400)) for _ in range(10)]
    for _ in range(120):
        parts = [passage[rng.randrange(9) :] for passage in rng.sample(passages, 3)]
        texts.append(str(rng.randrange(30)).join(parts))
    return [*texts, *texts[-5:], generate_text(99, 20_000) + generate_text(99, 9000)]


@given(st.text("abc", min_size=1, max_size=60))
def test_longest_previous_factors(text):
    def lcp_length(a, b):
        return len(os.path.commonprefix([text[a:], text[b:]]))

    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = np.array([0, *map(lcp_length, suffix_array, suffix_array[1:])])
    lengths, sources = longest_previous_factors(np.array(suffix_array), lcp_array)
    for start, length, source in zip(suffix_array, lengths, sources):
        assert length == max(
            (lcp_length(start, earlier) for earlier in range(start)), default=0
        )
        assert not length or (
            suffix_array[source] < start
            and lcp_length(start, suffix_array[source]) == length
        )


@pytest.mark.parametrize(
    "length, keep_first, runs_per_bucket",
    [(24, True, 4096), (30, False, 4), (50, True, 3)],
)
def test_removed_spans_match_brute_force(spark, length, keep_first, runs_per_bucket):
    texts = texts_with_repeats()
    rows_by_id = collect_by_doc_id(
        remove_repeats(documents(spark, texts), length, keep_first, runs_per_bucket)
    )
    for doc_id, expected in enumerate(
        brute_force_remove_repeats(texts, length, keep_first)
    ):
        assert (rows_by_id[doc_id]["removed"], rows_by_id[doc_id]["kept"]) == expected


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    docs_df = documents(
        spark, [text_a, text_a, text_b, text_b, text_a], ids=[None, 7, 7, 7, 9]
    )
    rows = collect_dicts(remove_repeats(add_conflicting_columns(docs_df)))
    actual = sorted((row["doc_id"] or -1, row["kept"].decode()) for row in rows)
    assert actual == sorted([(-1, ""), (7, text_a), (7, text_b), (7, text_b), (9, "")])
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_repeated_passages_report_removes_all_occurrences(spark, small_shop):
    docs = stored(small_shop, "documents")
    rows_by_id = collect_by_doc_id(repeated_passages(spark, small_shop))
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_remove_repeats([doc["text"] for doc in docs], 400, False)
    ):
        size = len(doc["text"].encode())
        expected = [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        assert list(rows_by_id[doc["doc_id"]].values())[1:] == expected


def test_removal_respects_utf8_character_boundaries(spark):
    # In UTF-8, é and ĩ share their last byte, and the two emoji share their first three.
    passage = "a passage that repeats"
    cases = [
        (f"é{passage}😀", f"é{passage}😀"),
        (f"ĩ{passage}😁", "ĩ😁"),
        (f"é{passage}😀", ""),
        (f"1{passage}2{passage}3", "123"),
        ("", ""),
        (None, None),
    ]
    docs_df = add_conflicting_columns(documents(spark, [text for text, _ in cases]))
    docs_df = docs_df.withColumn("removed", F.lit(7))
    cleaned_df = drop_repeated_passages(docs_df, length=12)
    assert cleaned_df.columns == docs_df.columns
    expected = [(n, text, "mine", 7) for n, (_, text) in enumerate(cases)]
    assert collect_sorted_tuples(cleaned_df, "doc_id text row removed") == expected
