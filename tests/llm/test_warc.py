"""Tests for WARC archive round trips and for reading deliberately corrupted files."""

import io
import random
from itertools import accumulate, chain, islice, repeat
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from galleria.llm import sql
from galleria.llm.queries import archive_pages
from galleria.llm.warc import read_archives, write_archives
from galleria.llm.warc_format import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGIC,
    format_record,
    read_frames,
    build_skippable_frame,
)
from tests.llm.support import generate_text, run_sql, write_tables
from tests.support import assert_same_table, collect_sorted_tuples

PAGES_SCHEMA = pa.schema(
    {"page_id": "int64", "url": "string", "html": "string", "payload": "int64"}
)
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}


def pages(rows):
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


EDGE_CASE_PAGES = [
    *((n, f"http://a.example/{n}", "é" * 500) for n in range(40)),
    *((n, None, "x" * 999) for n in (50, 51)),
    (52, "http://a.example/é \r\nWARC-Type: forged", None),
    (53, "", ""),
    (54, "http://a.example", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (54, "http://a.example", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (None, "http://a.example", "é" * 500),
    (55, "http://a.example", generate_text(1, 400_000)),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archive_pages_matches_reference_sql_on_edge_cases(spark, tmp_path, rows):
    folder = write_tables(tmp_path, pages=pages(rows))
    expected = run_sql(folder, "pages", sql.ARCHIVE_PAGES_SQL)
    assert_same_table(archive_pages(spark, folder).toArrow(), expected)


def test_archive_pages_matches_reference_sql(spark, medium_shop):
    expected = run_sql(medium_shop, "pages", sql.ARCHIVE_PAGES_SQL)
    assert_same_table(archive_pages(spark, medium_shop).toArrow(), expected)


def test_archives_start_with_dictionary_and_decompress_with_standard_zstd(
    spark, target
):
    rows = [
        (n, f"http://{n}.example", random.Random(n).randbytes(9000).hex())
        for n in range(300)
    ]
    write_archives(
        spark.createDataFrame(pages(rows)).coalesce(1), target, archive_megabytes=1
    )
    files = list(Path(target).glob("*.warc.zst"))
    record_count = 0
    for content in map(Path.read_bytes, files):
        assert int.from_bytes(content[:4], "little") == DICTIONARY_MAGIC
        dictionary = zstandard.decompress(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        decompressed = decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
        record_count += decompressed.count(b"WARC/1.1\r\n")
    assert len(files) > 1 and record_count == len(rows)
    expected = sorted((url, html.encode()) for _, url, html in rows)
    assert (
        collect_sorted_tuples(read_archives(spark, target), "url payload") == expected
    )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    samples = [
        format_record(WARC_HEADERS, generate_text(n, 50).encode()) for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(4096, samples, k=64, d=8)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_record = format_record({**WARC_HEADERS, "Note": "one\r\n two"}, b"body")
    cases = [
        (compress(valid_record), None),
        (
            compress(valid_record.replace(b"Length: 4", b"Length: 3")),
            "Content-Length is 3",
        ),
        (compress(valid_record[:-1] + b"x"), "two line breaks"),
        (compress(valid_record.replace(b"WARC/1.1", b"HTTP/1.1")), "WARC version"),
        (compress(valid_record.replace(b"WARC-Date", b"Date")), "lacks warc-date"),
        (
            compress(
                format_record(
                    {**WARC_HEADERS, "WARC-Block-Digest": "sha1:" + "A" * 32}, b""
                )
            ),
            "digest",
        ),
        (compress(valid_record)[:-4] + b"oops", "checksum"),
        (compress(format_record(WARC_HEADERS, b"x" * 20_000)), "more than 10000 bytes"),
        (compress(valid_record), None),
        (compress(valid_record)[:-9], "ends inside a frame"),
    ]
    dictionary_frame = build_skippable_frame(DICTIONARY_MAGIC, dictionary.as_bytes())
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame + b"".join(content for content, _ in cases)
    )
    (tmp_path / "empty.warc.zst").touch()
    rows = (
        read_archives(spark, str(tmp_path), largest_record=10_000)
        .orderBy("offset")
        .collect()
    )
    for row, (_, expected_error) in zip(rows, cases, strict=True):
        if expected_error:
            assert expected_error in row.error
        else:
            assert (row.error, row.payload, row.fields["note"]) == (
                None,
                b"body",
                "one two",
            )


def test_handles_magic_numbers_inside_frames_and_at_end_of_file(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    magic = zstandard.FRAME_HEADER
    markers = [magic, magic * 2, magic[:1] + magic, magic[:3], b"\n"]
    payloads = [
        b"".join(rng.randbytes(rng.randrange(9000)) + marker for marker in markers)
        for _ in range(60)
    ]
    frames = [
        zstandard.compress(format_record(WARC_HEADERS, payload)) for payload in payloads
    ]
    assert b"".join(frames).count(magic) > len(frames)
    for length in range(5):
        (tmp_path / f"{length}.warc.zst").write_bytes(b"".join(frames) + magic[:length])

    rows = collect_sorted_tuples(
        read_archives(spark, str(tmp_path)).coalesce(1), "archive offset payload"
    )
    expected = list(zip(accumulate(map(len, frames), initial=0), [*payloads, None]))
    for length in range(5):
        archive_rows = [
            row[1:] for row in rows if row[0].endswith(f"/{length}.warc.zst")
        ]
        assert archive_rows == (expected if length else expected[:-1])


@pytest.mark.parametrize("size", [1, 3, 50])
def test_read_frames_is_independent_of_chunk_size(size):
    frame = zstandard.compress(b"content")
    archive = (
        frame
        + b"junk" * 30
        + frame
        + build_skippable_frame(SKIPPABLE_MAGIC, frame)
        + frame[:-1]
    )

    def collect_frames(chunks):
        return [(offset, repr(content)) for offset, content in read_frames(chunks, 100)]

    expected = collect_frames([archive])
    assert [content.startswith("Damaged") for _, content in expected] == [
        False,
        True,
        False,
        True,
    ]
    assert (
        collect_frames(
            archive[start : start + size] for start in range(0, len(archive), size)
        )
        == expected
    )


def test_streams_unbounded_input_after_invalid_frame_length():
    corrupt_header = SKIPPABLE_MAGIC.to_bytes(4, "little") + b"\xff" * 4
    frames = read_frames(
        chain([corrupt_header], repeat(zstandard.compress(b"content"))), 100
    )
    assert "longer than" in str(next(frames)[1])
    assert {content for _, content in islice(frames, 1000)} == {b"content"}
