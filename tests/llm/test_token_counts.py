from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_text_df
from tripwatch.llm import queries, recipe
from tripwatch.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from tripwatch.llm.vocabularies import vocabulary_path

SCORES = {"a": -3.0, "b": -3.1, "ab": -4.01, "ba": -4.3, "aba": -7.4, "bbb": -5.57}


@pytest.fixture(scope="module")
def library_unigram() -> SentencePieceProcessor:
    """Build a reference SentencePiece unigram encoder with the same pieces and scores."""
    model = recipe.load_unigram_model()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model.normaliser)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:
        piece.score = model.scores.get(piece.piece, 0.0)
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


def enumerate_segmentations(word: str) -> list[list[str]]:
    prefixes = [piece for piece in SCORES if word.startswith(piece)]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(word[len(prefix) :])
        ]
        if word
        else [[]]
    )


@given(st.lists(st.text("ab", min_size=1, max_size=9)), st.sampled_from([0, 5, 1000]))
def test_trie_token_count_matches_best_segmentation(words, max_nodes):
    trie = PrefixTrie(SCORES, max_nodes)
    for word in words:
        best = max(
            enumerate_segmentations(word),
            key=lambda pieces: sum(map(SCORES.get, pieces)),
        )
        assert trie[word] == len(best)


def test_trie_caches_shared_prefixes():
    trie = PrefixTrie(SCORES, 1000)
    assert [trie[word] for word in ("abab", "abbb", "ab", "abé")] == [2, 2, 1, 3]
    assert len(trie.edges) == 7


def test_edge_case_token_counts_match_sentencepiece(spark, library_unigram, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(library_unigram.serialized_model_proto())
    model = UnigramModel.load(path)
    assert model.scores == recipe.load_unigram_model().scores
    counts_df = count_tokens(
        create_text_df(spark, enumerate(EDGE_CASE_TEXTS)), model, trie_nodes=50
    )
    expected = [len(library_unigram.encode(text or "")) for text in EDGE_CASE_TEXTS]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(expected)
    )


def test_token_counts_query_matches_sentencepiece(
    spark, sample_dir, sample_texts, library_unigram
):
    actual = dict(
        collect_sorted_rows(
            queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
        )
    )
    assert actual == {
        doc_id: len(library_unigram.encode(text))
        for doc_id, text in sample_texts.items()
    }

    bpe_tokenizer = SentencePieceProcessor(
        model_file=str(vocabulary_path(recipe.UNIGRAM_MODEL_FILE))
    )
    bpe_token_count = sum(
        len(bpe_tokenizer.encode(text)) for text in sample_texts.values()
    )
    assert sum(actual.values()) == pytest.approx(bpe_token_count, rel=0.1)
