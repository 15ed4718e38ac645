"""SentencePiece encoding for merge-type (BPE) vocabularies, by an agenda of pairs.

A text starts as single characters.  Every pair of neighbours that together
form a piece of the vocabulary is on an agenda, ordered by the piece's score and
then by place.  The best pair is merged, its new neighbours join the agenda, and
pairs whose symbols have gone since are passed over.  What can't be merged any
further becomes ids: a character outside the vocabulary its UTF-8 bytes, or the
unknown id where the vocabulary has no bytes.

Short chunks of text are merged together: their agendas lie side by side in one
array, and each step takes the best pair of every chunk.

White space is the letter ``▁``, which only starts pieces, so a text falls into
chunks that never merge with each other.  A chunk met before is not merged again.
New chunks are checked against the sentencepiece library, all those of an Arrow
batch in one call.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from neighborly.llm.bpe import Memory
from neighborly.llm.frames import slices

SPACE = "▁"
PLACE = (1 << 32) - 1  # places in a text fit these bits
UNKNOWN = " ⁇ "  # what an unknown id decodes to
CHUNKS_KEPT = 400_000  # bound of each half of a worker's memory of chunks
LONGEST_KEPT = 64  # characters of the longest chunk it holds
SHORT = 24  # characters of the longest chunk that is merged together with others
TOGETHER = 500  # chunks that the library encodes at a time
NO_PAIR = 1 << 30  # rank of neighbours that form no piece

codecs.register_error("mark_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class AgendaCodec:
    """Encodes and decodes as the sentencepiece library does with the same model file."""

    def __init__(self, model_file: str):
        self.library = library = SentencePieceProcessor(model_file=model_file)
        if library.normalize("  ﬁ ") != f"{SPACE * 3}ﬁ{SPACE}":
            raise ValueError("only models that keep the text as it is are supported")
        numbers = range(library.get_piece_size())
        names = [library.id_to_piece(k) for k in numbers]
        plain = [k for k in numbers if not (library.is_control(k) or library.is_unknown(k) or library.is_byte(k))]
        self.ids = {names[k]: k for k in plain}
        order = {score: k for k, score in enumerate(sorted({library.get_score(k) for k in plain}, reverse=True))}
        self.ranks = {names[k]: order[library.get_score(k)] * (PLACE + 1) for k in plain if len(names[k]) > 1}
        self.bytes = {int(names[k][1:-1], 16): k for k in numbers if library.is_byte(k)}
        self.unknown = library.unk_id()
        self.surfaces = [names[k].replace(SPACE, " ").encode() for k in numbers]
        for value, k in self.bytes.items():
            self.surfaces[k] = bytes([value])
        self.surfaces[self.unknown] = UNKNOWN.encode()
        self.leads = {k for k in plain if names[k].startswith(SPACE)}
        self.silent = {k for k in numbers if library.is_control(k)}
        merged = set("".join(name for name in self.ids if len(name) > 1))
        alone = "".join(re.escape(c) for c in map(chr, range(1, 32)) if c not in merged)
        starts_only = not any(re.search(f"[^{SPACE}]{SPACE}", name) for name in self.ids)
        pattern = f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if starts_only else "(?s).+"
        self.chunks = re.compile(pattern).findall
        self.alone = starts_only and "\n" not in merged
        self.known = Memory(CHUNKS_KEPT)
        self.letters = np.full(0x110000, -1, np.int32)  # ids of single characters
        for name in filter(lambda name: len(name) == 1, self.ids):
            self.letters[ord(name)] = self.ids[name]
        pairs = sorted(
            (self.ids[name[:k]] << 32 | self.ids[name[k:]], rank // (PLACE + 1), self.ids[name])
            for name, rank in self.ranks.items()
            for k in range(1, len(name))
            if name[:k] in self.ids and name[k:] in self.ids
        )
        self.pairs, self.pair_ranks, self.made = np.array([*pairs, (PLACE << 31, NO_PAIR, -1)], np.int64).T.copy()

    def merge(self, chunk: str) -> list[int]:
        """Ids of one chunk."""
        rank = self.ranks.get
        symbols, end = list(chunk), len(chunk)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # An entry is the rank of the merged piece and, in the low bits, the place of its left symbol.
        agenda = [found + k for k, found in enumerate(map(rank, map(add, chunk, chunk[1:]))) if found is not None]
        heapify(agenda)
        while agenda:
            top = heappop(agenda)
            left = top & PLACE
            right = after[left]
            # The pair may have been merged with others since.
            if right == end or not symbols[left] or rank(piece := symbols[left] + symbols[right]) != top - left:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = beyond = after[right]
            if beyond < end:
                before[beyond] = left
                if (found := rank(piece + symbols[beyond])) is not None:
                    heappush(agenda, found + left)
            first = before[left]
            if first >= 0 and (found := rank(symbols[first] + piece)) is not None:
                heappush(agenda, found + first)
        ids = list(map(self.ids.get, filter(None, symbols)))
        if None not in ids:
            return ids
        return list(chain.from_iterable(map(self._ids, filter(None, symbols))))

    def merge_all(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of many chunks."""
        merged: dict[str, bytes] = {}
        short = [chunk for chunk in chunks if len(chunk) <= SHORT]
        if short:
            symbols = self.letters[np.frombuffer("".join(short).encode("utf-32-le"), np.uint32)].astype(np.int64)
            sizes = np.fromiter(map(len, short), np.int64, len(short))
            known = np.minimum.reduceat(symbols, np.cumsum(sizes) - sizes) >= 0
            chosen = [chunk for chunk, plain in zip(short, known.tolist(), strict=True) if plain]
            merged = dict(zip(chosen, self._merge_short(symbols[np.repeat(known, sizes)], sizes[known]), strict=True))
        return [merged.get(chunk) or _packed(self.merge(chunk)) for chunk in chunks]

    def _look(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair forms."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        found = self.pairs[at] == pair
        return np.where(found, self.pair_ranks[at], NO_PAIR), self.made[at]

    def _merge_short(self, symbols: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Merge chunks of the given sizes, laid end to end, each in the order of its own agenda."""
        done: list[bytes] = [b""] * len(sizes)
        if not len(sizes):
            return done
        chunk, starts = np.arange(len(sizes)), np.cumsum(sizes) - sizes
        ranks, made = self._look(symbols, np.append(symbols[1:], 0))
        ranks[starts + sizes - 1] = NO_PAIR
        while len(chunk):
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(symbols)), starts)
            going = best >> 32 != NO_PAIR
            if not going.all():
                packed = symbols.astype(np.int32).tobytes()
                for k, a, size in zip(chunk[~going].tolist(), starts[~going].tolist(), sizes[~going].tolist(), strict=True):
                    done[k] = packed[4 * a : 4 * (a + size)]
            at = best[going] & PLACE
            symbols[at] = made[at]
            keep = np.repeat(going, sizes)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1  # where each kept symbol goes
            at = moved[at]
            symbols, ranks, made = symbols[keep], ranks[keep], made[keep]
            chunk, sizes = chunk[going], sizes[going] - 1
            starts = np.cumsum(sizes) - sizes
            # The merged symbol has new neighbours on both sides.
            ranks[at] = NO_PAIR
            for left in (at[at < starts + sizes - 1], at[at > starts] - 1):
                ranks[left], made[left] = self._look(symbols[left], symbols[left + 1])
        return done

    def _ids(self, symbol: str) -> Iterable[int]:
        found = self.ids.get(symbol)
        if found is not None:
            return (found,)
        return [self.bytes[value] for value in symbol.encode()] if self.bytes else (self.unknown,)

    def encode_batch(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, and whether the library gives the same for all of its chunks."""
        cut = [self.chunks(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        different = list(set(chain.from_iterable(cut)))
        met = dict(zip(different, map(self.known.again.get, different), strict=True))
        met |= {chunk: self.known.get(chunk) for chunk, ids in met.items() if ids is None}
        new = [chunk for chunk, ids in met.items() if ids is None]
        fresh = dict(zip(new, self.merge_all(new), strict=True))
        differing = self._differing(fresh)
        for chunk, ids in fresh.items():
            if len(chunk) <= LONGEST_KEPT and chunk not in differing:
                self.known.put(chunk, ids)
        met |= fresh
        encoded = [np.frombuffer(b"".join(map(met.__getitem__, chunks)), np.int32) for chunks in cut]
        return encoded, [differing.isdisjoint(chunks) for chunks in cut]

    def _differing(self, fresh: dict[str, bytes]) -> set[str]:
        """Chunks for which the library gives other ids.

        The library puts a ``▁`` before every text, so chunks that start with
        one leave it out, and others follow a line feed.
        """
        lead, chunks = self.library.encode("\n"), list(fresh)
        differing = set()
        for start in range(0, len(chunks), TOGETHER):
            group = chunks[start : start + TOGETHER]
            # Nothing merges with a line feed, so a text of one chunk per line checks them all.
            lines = _packed(lead[-1:]).join(map(fresh.__getitem__, group))
            if self.alone and self.library.encode("\n" + "\n".join(group)) == array("i", _packed(lead) + lines).tolist():
                continue
            for chunk in group:
                found = self.library.encode(chunk[1:] if chunk[0] == SPACE else "\n" + chunk)
                expected = lead[:1] if chunk == SPACE else found if chunk[0] == SPACE else found[len(lead) :]
                if fresh[chunk] != _packed(expected):
                    differing.add(chunk)
        return differing

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; the space that encoding put before it is taken away."""
        shown = [ids] if ids else []
        if not self.silent.isdisjoint(ids):
            shown = [list(run) for silent, run in groupby(ids, self.silent.__contains__) if not silent]
        data = (b"".join(map(self.surfaces.__getitem__, run)) for run in shown)
        text = "".join(run.decode("utf-8", "mark_each_byte") for run in data)
        return text[1:] if shown and shown[0][0] in self.leads else text


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=2)
def codec(model_file: str) -> AgendaCodec:
    """One codec per worker process; its memory of chunks outlives a task."""
    return AgendaCodec(model_file)


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the ids of each whole text, and ``<ids>_agree``: whether the library gives the same.

    A null or empty text has no ids.  Texts of any length are encoded whole.
    Existing columns of these names are replaced; other columns and repeated
    rows stay.  ``model_file`` must exist on every worker.
    """
    df = df.drop(ids, f"{ids}_agree")
    at = df.columns.index(text)

    def encoded(batches):
        encode = codec(model_file).encode_batch
        for part in slices(batches):
            found, agree = encode([value or "" for value in part.column(at).to_pylist()])
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            columns = [*part.columns, lists, pa.array(agree)]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, ids, f"{ids}_agree"])

    added = [StructField(ids, ArrayType(IntegerType())), StructField(f"{ids}_agree", BooleanType())]
    return df.mapInArrow(encoded, StructType([*df.schema.fields, *added]))


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each text, decode the ids again, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text in UTF-8) and agrees (with the library),
    one row per input row.  A null text counts as empty.
    """

    def digests(batches):
        decode = codec(model_file).decode
        decimal = list(map(str, range(codec(model_file).library.get_piece_size()))).__getitem__
        for part in slices(batches):
            ids = [row.values.to_numpy().tolist() for row in part.column(1)]
            hashed = [hashlib.sha256(",".join(map(decimal, row)).encode()).hexdigest() for row in ids]
            decoded = [hashlib.sha256(decode(row).encode()).hexdigest() for row in ids]
            counts = pa.array(map(len, ids), pa.int64())
            columns = [part.column(0), counts, pa.array(hashed), pa.array(decoded), part.column(2)]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "agrees"]
            )

    encoded = encode_pieces(docs.select("doc_id", "text"), model_file).select("doc_id", "piece_ids", "piece_ids_agree")
    return encoded.mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, agrees boolean"
    )
