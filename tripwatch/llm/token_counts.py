"""Count unigram tokens using dynamic programming, with a trie to cache shared pre-token prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie whose nodes hold the forward score and token count of their
prefix. A new pre-token only computes its new nodes, and a known one returns its cached count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tripwatch.llm.documents import annotate, to_utf8_bytes

# SentencePiece encodes a space as U+2581, and scores an unknown character as the lowest piece score
# minus a fixed penalty.
_PRE_TOKEN_PATTERN = re.compile("▁*[^▁]+|▁+")
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """Piece log probabilities and the serialised SentencePiece model used to normalise text."""

    scores: dict[str, float]
    normaliser: bytes

    @classmethod
    def load(cls, path: str | Path) -> UnigramModel:
        """Load a SentencePiece model with byte fallback.

        Unigram scores are used as is. A BPE model has only ranks, which are converted to
        probabilities using Zipf's law, so its token counts only approximate those of BPE encoding.
        """
        serialised = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=serialised)
        special_piece_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_piece_checks)
        }
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{path} has no byte fallback")
        if not all(map(_PRE_TOKEN_PATTERN.fullmatch, scores)):
            raise ValueError(f"{path} has pieces that span several words")
        if all(score.is_integer() for score in scores.values()):
            scores = _compute_zipf_scores(sorted(scores, key=scores.get, reverse=True))
        return cls(scores, serialised)


def count_tokens(
    docs: DataFrame, model: UnigramModel, trie_nodes: int = 600_000
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of the text's most probable segmentation.

    An out-of-vocabulary character counts as one token per byte. Ties between segmentations are
    broken by the longer last piece. Null and empty texts have no tokens. No shuffle is required.
    Each task resets its trie once it exceeds ``trie_nodes``, which does not affect the counts.
    """

    def make_counter() -> Callable[[bytes], tuple[int, int]]:
        normalise = SentencePieceProcessor(model_proto=model.normaliser).normalize
        trie = PrefixTrie(model.scores, trie_nodes)

        def count(text: bytes) -> tuple[int, int]:
            pre_tokens = _PRE_TOKEN_PATTERN.findall(
                normalise(text.decode(errors="replace"))
            )
            return len(pre_tokens), sum(map(trie.__getitem__, pre_tokens))

        return count

    return annotate(
        docs, to_utf8_bytes(), "n_pre_tokens long, n_tokens long", make_counter
    )


class PrefixTrie(dict):
    """Caches the token count of each pre-token, inserting it into the trie on a cache miss."""

    def __init__(self, scores: dict[str, float], max_nodes: int) -> None:
        # Index every suffix of every piece so the backward search can stop early.
        suffixes = (piece[start:] for piece in scores for start in range(1, len(piece)))
        self._endings = dict.fromkeys(suffixes, -math.inf) | scores
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._start_again()

    def _start_again(self) -> None:
        self.clear()
        self.edges: dict[int, int] = {}
        self._forward, self._tokens = [0.0], [0]

    def __missing__(self, pre_token: str) -> int:
        if len(self.edges) > self._max_nodes:
            self._start_again()
        node, path, edges = 0, [0], self.edges
        for character in pre_token:
            edge = node << 21 | ord(character)
            node = edges.get(edge) or edges.setdefault(
                edge, self._add_node(pre_token, path)
            )
            path.append(node)
        self[pre_token] = self._tokens[node]
        return self._tokens[node]

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Run one Viterbi step to extend ``path`` by one character, and return the new node id."""
        end = len(path)
        forward_scores = self._forward
        suffix_scores = self._endings
        best_score = forward_scores[path[-1]] + self._unknown
        prev_node = None
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(pre_token[start:end])
            if score is None:
                break
            score += forward_scores[path[start]]
            if score >= best_score:
                best_score, prev_node = score, path[start]
        forward_scores.append(best_score)
        if prev_node is None:
            self._tokens.append(
                self._tokens[path[-1]] + len(pre_token[end - 1].encode())
            )
        else:
            self._tokens.append(self._tokens[prev_node] + 1)
        return len(forward_scores) - 1


def _compute_zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Return Zipf log probabilities, rounded to 1/64 so sums are exact and ties deterministic."""
    total = math.fsum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: round(-64 * math.log(rank * total)) / 64
        for rank, piece in enumerate(pieces, 1)
    }
