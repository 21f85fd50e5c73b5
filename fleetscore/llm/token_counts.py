"""Count a text's tokens under a unigram vocabulary, without building the tokens.

The best split of a pre-token (a word with its leading boundary mark) maximises the sum of
its pieces' log-probabilities. A trie holds the distinct pre-tokens; each node keeps the
best score, and the number of pieces behind it, of the prefix it stands for. Words that
share a prefix share that work, and a word seen before costs one look-up.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetscore.llm.common import measure_rows

BOUNDARY = "▁"
# A character that no piece covers falls back to its UTF-8 bytes, each this unlikely.
BYTE_SCORE = -20.0
TRIE_NODES = 1_500_000

COUNTS = {"n_pretokens": T.LongType(), "n_tokens": T.LongType()}


@lru_cache(maxsize=1)
def load_pieces(path: str) -> dict[str, float]:
    """The pieces of a vocabulary file with log-probabilities by Zipf's law: 1 / rank, not normalised."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(usable, 1)}


class PretokenTrie(dict):
    """Maps a word to its number of tokens; holds at most ``limit`` trie nodes, then starts anew."""

    def __init__(self, pieces: dict[str, float], limit: int = TRIE_NODES) -> None:
        self.pieces, self.limit = pieces, limit
        self.endings = {piece[start:] for piece in pieces for start in range(len(piece))}
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.children: dict[tuple[int, str], int] = {}
        self.scores, self.counts = [0.0], [0]

    def __missing__(self, word: str) -> int:
        if len(self.scores) > self.limit:
            self.reset()
        token, node, path = BOUNDARY + word, 0, [0]
        for end, char in enumerate(token, 1):
            child = self.children.get((node, char))
            if child is None:
                child = self.children[node, char] = self.extend(token, end, path)
            node = child
            path.append(node)
        self[word] = self.counts[node]
        return self.counts[node]

    def extend(self, token: str, end: int, path: list[int]) -> int:
        """A new node for token[:end]: the best last piece after any shorter prefix."""
        n_bytes = len(token[end - 1].encode("utf-8", "surrogatepass"))
        best, count = self.scores[path[end - 1]] + BYTE_SCORE * n_bytes, self.counts[path[end - 1]] + n_bytes
        for start in range(end - 1, -1, -1):
            if (last := token[start:end]) not in self.endings:  # nor is anything longer the end of a piece
                break
            score = self.pieces.get(last)
            if score is not None and self.scores[path[start]] + score > best:
                best, count = self.scores[path[start]] + score, self.counts[path[start]] + 1
        self.scores.append(best)
        self.counts.append(count)
        return len(self.scores) - 1


@lru_cache(maxsize=1)
def known_words(path: str) -> PretokenTrie:
    """One trie per Python worker, which later tasks find filled."""
    return PretokenTrie(load_pieces(path))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(
    docs: DataFrame, text: str = "text", carry: list[str] | None = None, vocabulary: str | None = None
) -> DataFrame:
    """``docs`` with ``n_pretokens`` and ``n_tokens`` of each whole text; null and empty texts have none.

    ``vocabulary`` is the path of a sentencepiece file on every executor. Texts are counted
    where they lie: no shuffle, and memory is bounded by the trie's size.
    """
    path = vocabulary or default_vocabulary()

    def start():
        trie = known_words(path)

        def count(body: bytes | None) -> tuple[int, int]:
            words = (body or b"").decode().split()
            return len(words), sum(map(trie.__getitem__, words))

        return count

    return measure_rows(docs, [text], COUNTS, start, carry)
