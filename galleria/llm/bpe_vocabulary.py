"""Byte-level BPE vocabulary and the backtracking encoder that runs on executors.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning it re-encodes to the same two tokens (van Antwerpen and Neubeck, 2024). The
encoder takes the longest token at each position, found with an Aho-Corasick automaton. If a pair
is incompatible, it falls back to a shorter token or backtracks. Failed positions are never
revisited, so it runs in time linear in the text length.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import regex

# Letters and numbers added after Unicode 16, which the tokenizers library treats as symbols.
_NEWER_UNICODE_RANGES = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F "
    "12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 "
    "1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_NEWER_UNICODE_CHARS = regex.sub(
    r"(\w+) ?", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
_LETTER = rf"[\p{{L}}--[{_NEWER_UNICODE_CHARS}]]"
_NUMBER = rf"[\p{{N}}--[{_NEWER_UNICODE_CHARS}]]"

# Pre-tokenization splits text into pieces. BPE merges never cross a piece boundary.
_PRETOKENIZE_PATTERN = regex.compile(
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+"
    r"|\s+(?!\S)|\s+"
)
_LATIN_WORD_PATTERN = regex.compile(r" ?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-ɏ]+")

_NUM_BYTE_TOKENS = 256
_PAIR_CACHE_SIZE = 2**19


@dataclass
class Vocabulary:
    """BPE lookup tables, with tokens ranked as the 256 bytes followed by one token per merge.

    Token bytes are represented as Latin-1 strings for matching.
    """

    parts: list[tuple[int, int] | None]
    merged: dict[tuple[int, int], int]
    lengths: list[int]
    next_shorter: list[int | None]
    packed_ids: list[bytes]
    matcher: ahocorasick.Automaton
    special_ids: dict[str, int]
    bytes_by_id: list[bytes]
    compatible: dict[int, bool]

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Load a byte-level BPE tokenizer from a JSON file in the ``tokenizers`` library format."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        unicode_to_byte = _build_unicode_to_byte_map()
        ids = {
            token.translate(unicode_to_byte): id
            for token, id in spec["model"]["vocab"].items()
        }
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {id: token.encode("latin-1") for token, id in ids.items()}
        id_to_bytes |= {id: token.encode() for token, id in special_ids.items()}
        token_bytes = [id_to_bytes.get(id, b"") for id in range(max(id_to_bytes) + 1)]
        vocab = Vocabulary(
            [], {}, [], [], [], ahocorasick.Automaton(), special_ids, token_bytes, {}
        )

        ranks = {chr(byte): byte for byte in range(_NUM_BYTE_TOKENS)}
        vocab.parts += [None] * _NUM_BYTE_TOKENS
        for merge in spec["model"]["merges"]:
            merge_parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (part.translate(unicode_to_byte) for part in merge_parts)
            pair = ranks.get(left), ranks.get(right)
            if None in pair or not vocab._stay_apart(*pair):
                raise ValueError(
                    f"The merges of {path} are not in the order of BPE training"
                )
            ranks[left + right] = vocab.merged[pair] = len(ranks)
            vocab.parts.append(pair)
        for token, rank in ranks.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            vocab.next_shorter.append(
                next((ranks[p] for p in prefixes if p in ranks), None)
            )
            vocab.lengths.append(len(token))
            vocab.packed_ids.append(struct.pack("<I", ids[token]))
            vocab.matcher.add_word(token, rank)
        vocab.matcher.make_automaton()
        return vocab

    def encode(self, data: bytes) -> bytes:
        """Encode UTF-8 text that has no special tokens as packed little-endian uint32 IDs."""
        text = data.decode(errors="replace")
        if _LATIN_WORD_PATTERN.fullmatch(text):
            return self._encode_piece(data)
        return b"".join(
            [
                self._encode_piece(piece.encode())
                for piece in _PRETOKENIZE_PATTERN.findall(text)
            ]
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        lengths = self.lengths
        pair_cache = self.compatible
        size = len(piece)
        longest_match = [0] * (size + 1)
        for last_index, token in self.matcher.iter(piece.decode("latin-1")):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens = []
        failed_positions = set()
        pos = 0
        token = longest_match[0]
        while pos < size:
            end = pos + lengths[token]
            is_valid = end not in failed_positions
            if is_valid and tokens:
                is_valid = pair_cache.get(tokens[-1] << 24 | token)
                if is_valid is None:
                    is_valid = self._learn_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                pos, token = end, longest_match[end]
            elif token >= _NUM_BYTE_TOKENS:
                token = self.next_shorter[token]
            else:
                failed_positions.add(pos)
                token = tokens.pop()
                pos -= lengths[token]
        return b"".join(map(self.packed_ids.__getitem__, tokens))

    def _learn_pair(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility. The full table is too large to store."""
        if len(self.compatible) >= _PAIR_CACHE_SIZE:
            self.compatible.clear()
        return self.compatible.setdefault(
            left << 24 | right, self._stay_apart(left, right)
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges, latest first, checking for an earlier merge across the token boundary.
        """
        rank_limit = len(self.parts)
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                rank_limit = right + 1
                right = self.parts[right][0]
        return False


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the tokenizer file's placeholder code points (from U+0100) to non-printable bytes."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + index: byte for index, byte in enumerate(non_printable)}


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", 1),
        *(model.get(option) for option in options),
        *(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]),
    ]
    if any(unsupported):
        raise ValueError(
            "Only byte-level BPE without normalizer or further options is supported"
        )
