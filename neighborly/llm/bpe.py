"""BPE encoding that reuses chunks shared between texts.

A text is cut into passages at places that its own content decides: white
space where a rolling hash of the last 16 bytes has its low bits at zero.  A
passage that occurs in many documents is therefore cut out the same way in all
of them and encoded once per worker.  A passage not seen before is put together
from its words, which are chunks of their own.  The tokenizer drops white space
and never merges across it, so these joins are exact.

An unbroken run of letters can be as long as the text.  It is cut by the same
rolling hash, and there the joins need repair: the text around a join is
encoded again, with a growing margin, until the new tokens agree with the old
ones on both sides.  BPE output is right exactly when each pair of neighbouring
tokens is, so one shared token on either side proves the join.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from neighborly.llm.frames import row_mapper, slices

PASSAGE_WORDS = 32  # mean words in a passage; a power of two
LONG_RUN = 2048  # letters in a run from which it is cut
RUN_CHUNK = 512  # mean bytes of a chunk of such a run; a power of two
PASSAGES_KEPT, WORDS_KEPT = 20_000, 250_000  # bounds of a worker's memory of chunks

# How the tokenizer file splits normalised text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Words whose normal form Python and the tokenizer agree on: ASCII and the
# letters of Latin-1.
PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")
LETTERS = regex.compile(r"\p{L}+")


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes that end at each position."""
    h = _BYTE_CODES[data]
    for width in (1, 2, 4, 8):
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
    return h


_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Memory:
    """Chunks seen before; those met again outlive those met once."""

    def __init__(self, limit: int):
        self.limit, self.once, self.again = limit, {}, {}

    def get(self, key):
        found = self.again.get(key)
        if found is None:
            found = self.once.get(key)
            if found is not None:
                if len(self.again) >= self.limit:
                    self.again.clear()
                self.again[key] = found
        return found

    def put(self, key, value) -> None:
        if len(self.once) >= self.limit:
            self.once.clear()
        self.once[key] = value


class ChunkCodec:
    """Encodes as the tokenizer file does, without its special-token template."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.names = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.names[number] = name
        self.words, self.passages = Memory(WORDS_KEPT), Memory(PASSAGES_KEPT)
        self.byte_letters = _byte_letters()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self._passage, self._cut(text))), "<u4")

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' strings with a space between, special tokens included."""
        return " ".join(map(self.names.__getitem__, ids))

    def _cut(self, text: str) -> list[bytes]:
        data = text.encode("utf-8", "replace")
        codes = np.frombuffer(data, np.uint8)
        blank = np.flatnonzero((codes == 32) | (codes == 10))
        if blank.size < PASSAGE_WORDS:
            return [data]
        ends = blank[(rolling_hash(codes)[blank] >> np.uint32(16)) % PASSAGE_WORDS == 0].tolist()
        return [data[a:b] for a, b in zip([0, *ends], [*ends, len(data)], strict=True)]

    def _passage(self, passage: bytes) -> bytes:
        found = self.passages.get(passage)
        if found is None:
            words = passage.split()
            parts = list(map(self.words.again.get, words))
            if None in parts:
                parts = [part or self.words.get(word) or self._word(word) for part, word in zip(parts, words, strict=True)]
            found = b"".join(parts)
            self.passages.put(passage, found)
        return found

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if len(text) >= LONG_RUN and LETTERS.fullmatch(text):
            return _packed(self._long_run(text))
        if PLAIN.fullmatch(text) and "<|" not in text:
            ids = [
                token.id
                for piece in PIECES.findall(text.lower())
                for token in self.model.tokenize(
                    piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.byte_letters)
                )
            ]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = _packed(ids)
        self.words.put(word, packed)
        return packed

    def _long_run(self, run: str) -> list[int]:
        """Encode chunks of one run of letters and repair their joins."""
        run = unicodedata.normalize("NFC", run)
        data = np.frombuffer(run.encode("utf-32-le"), "<u4")
        hits = np.flatnonzero(rolling_hash((data & 255).astype(np.uint8)) >> np.uint32(16) & (RUN_CHUNK - 1) == 0)
        cuts = [int(x) for x in hits if 0 < x < len(run)]
        done: list[tuple[int, int]] = []  # (start, id) of each token so far
        for start, end in zip([0, *cuts], [*cuts, len(run)], strict=True):
            chunk = run[start:end]
            tokens = self.passages.get(chunk)
            if tokens is None:
                tokens = self._tokens(chunk)
                self.passages.put(chunk, tokens)
            tokens = [(start + at, number) for at, number in tokens]
            done = self._joined(run, done, tokens, end) if done else tokens
        return [number for _, number in done]

    def _tokens(self, text: str) -> list[tuple[int, int]]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(at, number) for (at, _), number in zip(found.offsets, found.ids, strict=True)]

    def _joined(self, run: str, left: list, right: list, end: int) -> list[tuple[int, int]]:
        margin = 4
        while True:
            a = max(0, len(left) - margin)
            b = min(len(right), margin)
            stop = right[b][0] if b < len(right) else end
            fresh = [(left[a][0] + at, number) for at, number in self._tokens(run[left[a][0] : stop])]
            starts_alike = a == 0 or fresh[0] == left[a]
            old = {token: k for k, token in enumerate(right[:b])}
            # The last tokens next to the cut-off end of the window don't count.
            meet = next((k for k, token in enumerate(fresh[: -2 if b < len(right) else None]) if token in old), None)
            if starts_alike and (meet is not None or b == len(right)):
                if meet is None:
                    return left[:a] + fresh
                return left[:a] + fresh[:meet] + right[old[fresh[meet]] :]
            margin *= 2


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def codec(tokenizer_file: str) -> ChunkCodec:
    """One codec per worker process; its memory of chunks outlives a task."""
    return ChunkCodec(tokenizer_file)


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; a null text has none.

    An existing column named ``ids`` is replaced.  ``tokenizer_file`` must
    exist on every worker.
    """
    df = df.drop(ids)
    at = df.columns.index(text)

    def encoded(batches):
        encode = codec(tokenizer_file).encode
        for part in slices(batches):
            found = [encode(value or "") for value in part.column(at).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, ids])

    schema = StructType([*df.schema.fields, StructField(ids, ArrayType(IntegerType()))])
    return df.mapInArrow(encoded, schema)


def roundtrip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each text, decode the ids again, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8), one
    row per input row.  A null text counts as empty: no tokens, and digests of
    nothing.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )

    def make():
        bpe = codec(tokenizer_file)

        def of_row(doc_id, text):
            ids = bpe.encode(text or "")
            decoded = bpe.decode(ids.tolist())
            yield doc_id, len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

        return of_row

    return docs.select("doc_id", "text").mapInArrow(
        row_mapper(make, schema), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
