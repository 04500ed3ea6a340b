"""Tests for content-defined chunking and fingerprint containment."""

import statistics

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galleria.llm.fingerprints import (
    _GEAR_TABLE,
    format_fingerprint,
    chunks,
    containment,
    fingerprint,
)
from tests.llm.support import generate_text


def reference_chunks(data, target_size):
    result, start, gear_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        gear_hash = (gear_hash * 2 + int(_GEAR_TABLE[byte])) % 2**32
        size = end - start
        threshold = (
            2**31 // target_size if size <= target_size else 2**33 // target_size
        )
        if (
            (size >= target_size // 4 and gear_hash < threshold)
            or size == 4 * target_size
            or end == len(data)
        ):
            result.append(data[start:end])
            start = end
    return result


@given(st.binary(max_size=600), st.integers(1, 4), st.sampled_from([8, 64]))
def test_chunks_match_reference_rolling_hash(data, repeats, target_size):
    assert list(chunks(data * repeats, target_size)) == reference_chunks(
        data * repeats, target_size
    )


def test_chunk_sizes_are_close_to_target_size():
    sizes = [len(chunk) for chunk in chunks(generate_text(1, 30_000).encode())][:-1]
    assert 16 <= min(sizes) and max(sizes) <= 256
    assert 60 < statistics.mean(sizes) < 90 and statistics.stdev(sizes) < 45


def test_containment_handles_shifted_and_empty_texts(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    long_text = generate_text(3, 200_000)
    cases = [
        (text, text, 1, 1),
        (text, f"é {other_text} {text} {other_text}", 0.95, 1),
        (text + other_text, text, 0.45, 0.55),
        (text, other_text, 0, 0),
        (long_text, "x" + long_text, 0.99, 1),
        (None, "", 1, 1),
        ("", text, 0, 0),
        (text, None, 0, 0),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "a string, b string"
    ).coalesce(1)
    a = fingerprint(F.col("a"))
    b = fingerprint(F.col("b"))
    rows = pairs_df.select(
        containment(a, b), format_fingerprint(a) == format_fingerprint(b)
    ).collect()
    for (text_a, text_b, min_score, max_score), (score, is_equal) in zip(
        cases, rows, strict=True
    ):
        assert min_score <= score <= max_score
        assert is_equal == ((text_a or "") == (text_b or ""))


def test_rejects_chunk_size_too_large_for_fingerprint_entries(spark):
    with pytest.raises(ValueError):
        fingerprint(F.col("text"), 1024)
