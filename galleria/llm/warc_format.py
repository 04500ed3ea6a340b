"""Read and write WARC 1.1 records and the Zstandard frames of a .warc.zst file.

A file may begin with a skippable frame containing an optionally compressed dictionary. Each
record is stored as one frame. Any other skippable frames between records are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Mapping

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_RLE_BLOCK_TYPE = 1
_MAX_FRAME_HEADER_BYTES = 18
# The specification requires readers to support dictionaries up to this size.
_MAX_DICTIONARY_BYTES = 2**23


class Damaged(ValueError):
    """The data is corrupt or does not conform to the format."""


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a skippable frame, which standard Zstandard decoders ignore."""
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{header}Content-Length: {len(block)}"
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def read_frames(
    chunks: Iterable[bytes], max_record_bytes: int
) -> Iterator[tuple[int, bytes | Damaged]]:
    """Yield the offset and decompressed content of each record frame.

    Chunks need not align with frame boundaries, and frames are buffered one at a time. A corrupt
    frame yields a ``Damaged`` error in place of its content, and reading resumes at the next frame.
    """
    stream = _BufferedStream(chunks, reach=max_record_bytes + _MAX_DICTIONARY_BYTES)
    decompressor = zstandard.ZstdDecompressor()
    while stream.head(1):
        try:
            magic = stream.integer(0, 4)
            if magic & ~0xF == SKIPPABLE_MAGIC:
                frame = stream.peek(0, 8 + stream.integer(4, 4))
                if (stream.offset, magic) == (0, DICTIONARY_MAGIC):
                    decompressor = _build_dictionary_decompressor(
                        frame[8:], stream.reach
                    )
            else:
                frame = stream.peek(0, _frame_size(stream))
                yield stream.offset, _decompress(decompressor, frame, max_record_bytes)
            stream.skip(len(frame))
        except (Damaged, zstandard.ZstdError) as error:
            yield stream.offset, Damaged(str(error))
            stream.skip_to_next(zstandard.FRAME_HEADER)


def parse_record(record: bytes) -> dict[str, object]:
    """Parse a record and validate its header, length and digests.

    The payload is the body for HTTP messages and the whole block otherwise. Revisit records have
    no payload, so their declared payload digest is returned unverified.
    """
    header, blank_line, rest = record.partition(_BLANK_LINE)
    fields = _parse_header(header)
    length = fields["content-length"]
    if not (
        blank_line and length.lstrip("0") == str(len(rest) - 4).lstrip("0") and length
    ):
        raise Damaged(
            f"Content-Length is {length}, but the block has {len(rest) - 4} bytes"
        )
    if not rest.endswith(_BLANK_LINE):
        raise Damaged("the record doesn't end with two line breaks")
    payload = block = rest[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if fields["warc-type"] == "revisit":
        payload = None
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_digest": _verify_digest(fields.get("warc-payload-digest"), payload),
    }


def _parse_header(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, joining repeats with commas."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise Damaged("the frame doesn't start with a WARC version")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("a header line has no colon")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in _MANDATORY_FIELDS if name not in fields]:
        raise Damaged(f"the header lacks {', '.join(missing)}")
    return fields


def _verify_digest(declared: str | None, content: bytes | None) -> str | None:
    """Verify a base16 or base32 digest against the content, if any, and return ``algorithm:hex``.

    If no digest is declared, return the content's SHA-1, or None if there is no content either.
    """
    if declared is None:
        return None if content is None else f"sha1:{hashlib.sha1(content).hexdigest()}"
    algorithm, _, value = declared.lower().partition(":")
    try:
        actual = hashlib.new(algorithm.replace("-", ""), content or b"")
        if len(value := value.rstrip("=")) != 2 * actual.digest_size:
            value = base64.b32decode(
                value + "=" * (-len(value) % 8), casefold=True
            ).hex()
        matches = content is None or actual.hexdigest() == value
    except (TypeError, ValueError):
        raise Damaged(f"the digest {declared} can't be read") from None
    if not matches:
        raise Damaged(f"the content doesn't have the digest {declared}")
    return f"{actual.name}:{value}"


def _build_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise Damaged(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _frame_size(stream: _BufferedStream) -> int:
    """Compute the compressed size of the next frame from its block headers."""
    header = stream.head(_MAX_FRAME_HEADER_BYTES)
    has_checksum = zstandard.get_frame_parameters(header).has_checksum
    size = zstandard.frame_header_size(header)
    is_last = False
    while not is_last:
        block_header = stream.integer(size, 3)
        size += 3 + (
            1 if block_header >> 1 & 3 == _RLE_BLOCK_TYPE else block_header >> 3
        )
        is_last = block_header & 1
    return size + 4 * has_checksum


class _BufferedStream:
    """A byte stream at ``offset`` that reads chunks lazily, with ``reach`` bytes of lookahead."""

    def __init__(self, chunks: Iterable[bytes], reach: int):
        self.offset = 0
        self.reach = reach
        self._pieces = iter(chunks)
        self._held = bytearray()

    def head(self, size: int) -> bytes:
        """Return the next ``size`` bytes without consuming them, or fewer at EOF."""
        self._fetch(size)
        return bytes(self._held[:size])

    def peek(self, relative_offset: int, size: int) -> bytes:
        """Return ``size`` bytes without consuming them; raise ``Damaged`` past EOF or ``reach``."""
        if relative_offset + size > self.reach:
            raise Damaged(f"the frame is longer than {self.reach} bytes")
        if not self._fetch(relative_offset + size):
            raise Damaged("the file ends inside a frame")
        return bytes(self._held[relative_offset : relative_offset + size])

    def integer(self, relative_offset: int, size: int) -> int:
        return int.from_bytes(self.peek(relative_offset, size), "little")

    def skip(self, size: int) -> None:
        del self._held[:size]
        self.offset += size

    def skip_to_next(self, marker: bytes) -> None:
        """Advance to the next occurrence of ``marker``, or to EOF if there is none."""
        self.skip(1)
        while self._fetch(len(marker)):
            if (index := self._held.find(marker)) >= 0:
                self.skip(index)
                return
            self.skip(len(self._held) - len(marker) + 1)
        self.skip(len(self._held))

    def _fetch(self, size: int) -> bool:
        while (
            len(self._held) < size and (chunk := next(self._pieces, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size
