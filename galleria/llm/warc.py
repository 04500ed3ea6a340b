"""Read and write web archives as Zstandard-compressed WARC files (.warc.zst).

I/O uses Spark's built-in sources and sinks, so any storage backend works and task retries leave
no partial or duplicate archives. Tasks stream their files, so there is no file size limit.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galleria.llm.arrays import Batches
from galleria.llm.corpus import checkpoint, text_or_empty
from galleria.llm.warc_format import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGIC,
    Damaged,
    format_record,
    parse_record,
    read_frames,
    build_skippable_frame,
)
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import splittable
from galleria.sources import storage

MIN_REVISIT_BYTES = 1000
ARCHIVE_MEGABYTES = 64
MAX_RECORD_BYTES = 2**30
DICTIONARY_SAMPLE_PAGES = 500
PAGE_ID_FIELD = "page-id"

_ARCHIVE_SUFFIX = ".warc.zst"
_DICTIONARY_BYTES = 2**16
_SAMPLE_BYTES = 2**14
_MEGABYTE = 2**20
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Make the text source return a file's raw bytes, split on each frame's magic number.
_RAW_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": _ARCHIVE_SUFFIX,
    # The same setting, under the key used by Hadoop's shaded client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": _ARCHIVE_SUFFIX,
    "encoding": "ISO-8859-1",
    "lineSep": zstandard.FRAME_HEADER.decode("ISO-8859-1"),
}
_RECORDS_SCHEMA = (
    "archive string, offset bigint, record_id string, record_type string, url string, "
    "fields map<string,string>, payload binary, payload_digest string, error string"
)


def read_archives(
    spark: SparkSession, location: str, largest_record: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the .warc.zst files at ``location`` into a DataFrame with one row per record.

    Columns: the ``archive`` and the frame's ``offset`` in it; ``record_id``, ``record_type`` and
    ``url``; all header ``fields`` keyed by lowercase name; the ``payload``, null for a revisit; and
    ``payload_digest`` as ``algorithm:hex``. A record that fails frame, header, length or digest
    validation, or exceeds ``largest_record`` bytes, produces a row with its location and an
    ``error``, and reading resumes at the next frame. Empty files produce no rows. Task memory
    usage depends on record size, not file size.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archive(path: str, chunks: Iterable[bytes]) -> Iterator[dict]:
        for offset, content in read_frames(chunks, largest_record):
            try:
                if isinstance(content, Damaged):
                    raise content
                record = parse_record(content)
            except Damaged as error:
                record = {"error": str(error)}
            yield {"archive": path, "offset": offset, **record}

    def decode(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (path, size), file_rows in groupby(
            rows, itemgetter("file_path", "file_size")
        ):
            records = parse_archive(
                path, _restore_magic_numbers((row["value"] for row in file_rows), size)
            )
            for record_batch in _batch_by_megabyte(
                records, lambda row: 512 + len(row.get("payload") or b"")
            ):
                yield pa.RecordBatch.from_pylist(record_batch, arrow_schema)

    files = spark.read.options(**_RAW_READ_OPTIONS).text(
        location, pathGlobFilter=f"*{_ARCHIVE_SUFFIX}"
    )
    chunks = files.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) value"
    )
    return chunks.mapInArrow(decode, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct with the ``columns`` of the record referenced by ``refers_to``.

    It is null if ``refers_to`` is null or the referenced record is missing. Materialize
    ``records`` first, because it is read more than once.
    """
    originals = records.where(F.col("refers_to").isNull())
    lookup = originals.groupBy(*aliased_columns(refers_to="record_id"))
    lookup = lookup.agg(F.first(F.struct(*columns)).alias("original"))
    revisits = records.where(F.col("refers_to").isNotNull())
    resolved = revisits.join(splittable(lookup), "refers_to", "left")
    return originals.unionByName(resolved, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_megabytes: int = ARCHIVE_MEGABYTES,
) -> None:
    """Write one WARC record per row of ``pages (page_id, url, html)`` to a new folder.

    The payload is the UTF-8 encoded html, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response and
    the others become revisit records. A page with a null id is always a response, a null url
    becomes ``about:blank``, and duplicate rows produce duplicate records. The compression
    dictionary is trained on ``DICTIONARY_SAMPLE_PAGES`` pages.
    """
    payload = text_or_empty("html").cast("binary")
    digests = aliased_columns(
        content=F.sha2(payload, 256), sha1=F.unhex(F.sha1(payload))
    )
    rows = pages.select("page_id", "url", payload.alias("payload"), *digests)
    by_content = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    responses = by_content.agg(
        *aliased_columns(response_id=F.max("page_id"), lowest=F.min("page_id"))
    )
    responses = checkpoint(responses.where("lowest < response_id").drop("lowest"))

    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    sample = rows.withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
    dictionary = _train_dictionary(
        [
            _format_page_record(row.asDict(), date)
            for row in sample.take(DICTIONARY_SAMPLE_PAGES)
        ]
    )

    def encode(batches: Batches) -> Batches:
        """Yield rows of about 1 MB of frames. Each file's first row includes the dictionary."""
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_checksum=True
        ).compress
        frames = (
            compress(_format_page_record(row, date))
            for batch in batches
            for row in batch.to_pylist()
        )
        for index, frame_batch in enumerate(_batch_by_megabyte(frames, len)):
            if dictionary and index % archive_megabytes == 0:
                frame_batch.insert(
                    0,
                    build_skippable_frame(
                        DICTIONARY_MAGIC, zstandard.compress(dictionary)
                    ),
                )
            yield pa.record_batch({"value": [b"".join(frame_batch)]})

    # The text sink writes string bytes unchanged. An empty skippable frame is the line separator.
    encoded = rows.join(responses, "content", "left").mapInArrow(encode, "value binary")
    writer = encoded.select(F.col("value").cast("string")).write
    line_separator = build_skippable_frame(SKIPPABLE_MAGIC).decode()
    writer.option("maxRecordsPerFile", archive_megabytes).text(
        folder, "none", line_separator
    )
    file_system, path = storage.get_filesystem_and_path(pages.sparkSession, folder)
    for name in storage.children(pages.sparkSession, folder, "part-*.txt"):
        archive = name.removesuffix(".txt") + _ARCHIVE_SUFFIX
        if not file_system.rename(path.suffix(f"/{name}"), path.suffix(f"/{archive}")):
            raise OSError(f"{folder}/{name} could not be given its suffix")


def _restore_magic_numbers(chunks: Iterable[bytes], file_size: int) -> Iterator[bytes]:
    """Restore the magic numbers a file was split on. Its size determines if it ends with one."""
    for chunk in chunks:
        restored = (chunk + zstandard.FRAME_HEADER)[:file_size]
        file_size -= len(restored)
        yield restored


def _format_page_record(page: dict, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{page['content']}').urn}>"

    page_id = page["page_id"]
    response_id = page.get("response_id")
    payload = page["payload"]
    is_revisit = None not in (page_id, response_id) and page_id != response_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        PAGE_ID_FIELD.title(): page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = build_record_id(response_id)
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _train_dictionary(records: list[bytes]) -> bytes:
    """Train a Zstandard dictionary on sample records, or return empty bytes if there are too few."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _batch_by_megabyte[T](
    items: Iterable[T], size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group consecutive items into batches, flushing each as soon as it reaches one megabyte."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= _MEGABYTE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
