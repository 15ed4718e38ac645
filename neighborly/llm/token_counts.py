"""Greedy word-piece token counts in one pass over each word.

The longest-match automaton is a trie of all pieces.  Each node also has a
failure link and the number of pieces that are complete once the link is
taken.  Reading a byte either follows the trie or adds that number and follows
the link, so a word of n bytes takes at most 2n steps, and no piece is ever
built or looked up again.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neighborly.llm.frames import row_mapper

CONTINUED = b"##"  # starts a piece that only continues a word
WORDS_KEPT = 1_000_000  # bound of a worker's memory of word lengths
PARTS = regex.compile(r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]")


class LongestMatch:
    """Counts the pieces of a greedy longest-match split.

    When no piece starts with ``##``, every piece may stand anywhere in a word.
    """

    def __init__(self, pieces: Iterable[bytes]):
        pieces = {piece for piece in pieces if piece and piece != CONTINUED}
        split = any(piece.startswith(CONTINUED) for piece in pieces)
        self.rest = 1 if split else 0  # the state in the middle of a word
        self.step: list[dict[int, int]] = [{}, {}]
        complete = set()
        for piece in pieces:
            at = 0
            if split and piece.startswith(CONTINUED):
                at, piece = 1, piece[len(CONTINUED) :]
            for byte in piece:
                if byte not in self.step[at]:
                    self.step[at][byte] = len(self.step)
                    self.step.append({})
                at = self.step[at][byte]
            complete.add(at)
        self.link: list[int | None] = [None] * len(self.step)
        self.popped = [0] * len(self.step)
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for byte, node in self.step[parent].items():
                queue.append(node)
                if node in complete:
                    self.link[node], self.popped[node] = self.rest, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at is not None and byte not in self.step[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.popped[node] = self.step[at][byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; a word that pieces can't spell is one unknown token."""
        at, pieces = 0, 0
        for byte in word:
            while byte not in self.step[at]:
                if self.link[at] is None:
                    return 1
                pieces += self.popped[at]
                at = self.link[at]
            at = self.step[at][byte]
        while at != self.rest and at != 0:
            if self.link[at] is None:
                return 1
            pieces += self.popped[at]
            at = self.link[at]
        return pieces


def read_pieces(tokenizer_file: str) -> set[bytes]:
    """The pieces of a byte-level BPE vocabulary file, without end-of-word marks."""
    from neighborly.llm.bpe import _byte_letters

    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end = model.get("end_of_word_suffix") or ""
    codes = {letter: byte for byte, letter in _byte_letters().items()}
    return {bytes(codes[letter] for letter in piece.removesuffix(end)) for piece in model["vocab"]}


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> tuple[LongestMatch, dict[str, int]]:
    return LongestMatch(read_pieces(tokenizer_file)), {}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Words and greedy word-piece tokens of each whole text.

    Returns doc_id, n_words and n_tokens, one row per input row.  Text is
    lower-cased; letters, single digits and single other characters are split
    as separately.  A null or empty text has no tokens.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64())])

    def make():
        automaton, known = _counter(tokenizer_file)

        def of_row(doc_id, text):
            words = (text or "").split()
            counts = list(map(known.get, words))
            if None in counts:
                if len(known) > WORDS_KEPT:
                    known.clear()
                for k, count in enumerate(counts):
                    if count is None:
                        word = words[k]
                        counts[k] = known[word] = sum(
                            automaton.count(part.encode("utf-8", "replace")) for part in PARTS.findall(word.lower())
                        )
            yield doc_id, len(words), sum(counts)

        return of_row

    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(
        row_mapper(make, schema), "doc_id long, n_words long, n_tokens long"
    )
