"""SentencePiece ids by the agenda of pairs, against the library itself."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from neighborly.llm import agenda_bpe
from neighborly.llm.agenda_bpe import AgendaCodec, encode_pieces, piece_digests

DOCS = "doc_id long, text string, piece_ids string"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec(model_file):
    return AgendaCodec(model_file)


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test, with control strings, odd white space and characters beyond the vocabulary."""
    rng = random.Random(1)
    signs = ["a", "b", " ", " ", "e", "▁", "\n", "\t", "\x00", "\r", "<s>", "0x", "é", "日", "①", "😀", "　", "the ", "ing"]
    made = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    return [*made, "a" * 5000, " " * 300, "▁▁▁x", "the" * 3000, "\n\n \n", "�", "<0x41>", "</s>", "", "words " * 20_000]


def test_ids_equal_the_library(codec, texts):
    found, agree = codec.encode_batch(texts)
    assert [ids.tolist() for ids in found] == codec.library.encode(texts)
    assert all(agree)


def test_any_ids_decode_as_in_the_library(codec):
    rng = random.Random(2)
    rows = [[rng.randrange(rng.choice([262, 32000])) for _ in range(rng.randint(0, 8))] for _ in range(5000)]
    assert [codec.decode(ids) for ids in rows] == [codec.library.decode(ids) for ids in rows]


def test_a_wrong_merge_is_reported(model_file):
    codec = AgendaCodec(model_file)
    codec.made[codec.made == codec.ids["▁the"]] = codec.ids["▁an"]
    _, agree = codec.encode_batch(["in the house", "a house"])
    assert agree == [False, True]


def test_chunks_outlast_a_small_memory(model_file, texts, monkeypatch):
    monkeypatch.setattr(agenda_bpe, "CHUNKS_KEPT", 3)
    codec = AgendaCodec(model_file)
    for text in texts[:200]:
        assert codec.encode_batch([text, text])[0][1].tolist() == codec.library.encode(text)


def test_digests_of_a_table(spark, codec, model_file, texts):
    rows = [(k, text, "x") for k, text in enumerate(texts[-300:])]
    rows += [rows[3], (None, "no id", None), (700, None, None)]
    found = piece_digests(spark.createDataFrame(rows, DOCS), model_file).collect()

    def digests(doc_id, text):
        ids = codec.library.encode(text or "")
        hashes = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), codec.library.decode(ids))]
        return doc_id, len(ids), *hashes, True

    assert sorted(map(str, map(tuple, found))) == sorted(str(digests(*row[:2])) for row in rows)
    assert piece_digests(spark.createDataFrame([], DOCS), model_file).collect() == []


def test_other_columns_stay(spark, codec, model_file):
    row = encode_pieces(spark.createDataFrame([(1, "in the house", "old")], DOCS), model_file).first()
    assert (row.doc_id, row.piece_ids, row.piece_ids_agree) == (1, codec.library.encode("in the house"), True)
