from __future__ import annotations

import random
from hashlib import sha256

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_text_df
from tripwatch.llm import queries, recipe
from tripwatch.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    serialise_model,
)
from tripwatch.llm.vocabularies import read_ranks, vocabulary_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.mark.parametrize("name", [recipe.BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(5)
    ranks = read_ranks(vocabulary_path(name))
    alphabet = [
        *"aaeet  \n\r\t'sld019.,=-éßЖ中🙂\x00\x1c\x85\xa0\u2028\u0301²",
        "'ll",
        "the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(500)),
    ]
    model = serialise_model(ranks)
    encoded_df = encode_documents(
        create_text_df(spark, enumerate(texts)), model, cache_bytes=20_000
    )
    reference_bpe = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = decode_documents(encoded_df, model).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.token_ids == reference_bpe.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_pieces_are_scored_by_negative_rank():
    model = SentencePieceProcessor(
        model_proto=serialise_model(SINGLE_BYTE_RANKS | {b"ab": 256})
    )
    assert [model.get_score(rank) for rank in (0, 97, 256)] == [0, -97, -256]


def test_token_unreachable_by_merges_is_used_on_exact_match(spark):
    model = serialise_model(SINGLE_BYTE_RANKS | {b"abc": 256})
    encoded_df = encode_documents(
        create_text_df(spark, [(1, "abc"), (2, "abcd")], 1), model
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == [
        (1, [256]),
        (2, [97, 98, 99, 100]),
    ]


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], [195], None, [104, None], [256], [-1]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, token_ids array<long>"
    )
    decoded_df = decode_documents(
        encoded_df.coalesce(1), serialise_model(SINGLE_BYTE_RANKS)
    )
    assert collect_sorted_rows(decoded_df, "n", "decoded") == list(
        enumerate([b"hi", b"", b"\xc3", *[None] * 4])
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 300}])
def test_rejects_incomplete_vocabularies(ranks):
    with pytest.raises(ValueError):
        serialise_model(ranks)


def test_query_token_hashes_match_tiktoken(
    spark, sample_dir, sample_texts, library_bpe
):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        token_ids = library_bpe.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_rows(queries.byte_bpe(spark, sample_dir)) == expected
