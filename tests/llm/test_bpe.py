"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
import struct

import pytest
import tokenizers

from galleria.llm.bpe_vocabulary import Vocabulary
from galleria.llm.queries import TOKENIZER_FILE, load_tokenizer, token_round_trip
from tests.llm.support import collect_by_doc_id, documents, add_conflicting_columns
from tests.support import stored, collect_sorted_tuples


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


def edge_case_texts():
    rng = random.Random(4)
    fragments = [*" \n\t\r'sa1.!-=é\x00\x1c\x85\xa0 ́漢😀²՘", "  ", "'ll", "the", "ing"]
    fragments += ["<|endoftext|>", "<|", "endoftext|>", "Über"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(rng.choices("aeinrst", k=rng.randrange(200))) for _ in range(500)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(50)) for _ in range(200)
    ]
    return [
        *texts,
        None,
        "",
        "a" * 50_001,
        "=" * 9999,
        " " * 3000 + "x",
        "word " * 200_000,
    ]


def test_round_trip_matches_reference_ids_and_original_text(spark, library, tokenizer):
    texts = edge_case_texts()
    actual = collect_by_doc_id(
        tokenizer.round_trip(add_conflicting_columns(documents(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        token_ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(actual[doc_id].values()) == [
            doc_id,
            len(token_ids),
            token_ids,
            text or "",
        ], repr(text)


@pytest.mark.parametrize("packed", [False, True])
def test_decode_inverts_encode(spark, tokenizer, packed):
    docs_df = documents(
        spark, ["Grüße<|endoftext|>", "twice", "twice", ""], ids=[None, 1, 1, 2]
    )
    assert collect_sorted_tuples(
        tokenizer.decode(tokenizer.encode(docs_df, packed))
    ) == collect_sorted_tuples(docs_df, "doc_id text")
    assert tokenizer.decode(tokenizer.encode(docs_df.limit(0), packed)).count() == 0


def test_decode_matches_reference_for_arbitrary_ids(spark, library, tokenizer):
    rng = random.Random(6)
    sequences = [rng.choices([*range(300), 50_256, 70_000], k=12) for _ in range(200)]
    rows = [*enumerate(sequences), (200, None), (201, [None])]
    decoded_df = tokenizer.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    expected = [
        library.decode(token_ids, skip_special_tokens=False)
        for token_ids in [*sequences, [], []]
    ]
    assert collect_sorted_tuples(decoded_df) == list(enumerate(expected))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_round_trip_query_matches_reference(spark, library, small_shop):
    actual = collect_by_doc_id(token_round_trip(spark, small_shop))
    for doc in stored(small_shop, "documents"):
        token_ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert list(actual[doc["doc_id"]].values())[1:] == [len(token_ids), *digests]
