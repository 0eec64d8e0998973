"""Packing and the token store against the tokenizers library on whole texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbis.llm.packing import pack
from orbis.llm.text import PieceEncoder, tokenizer_file
from orbis.llm.token_store import EliasFano, read_store, write_store

TEXTS = [
    "One fish, two fish. Red fish, blue fish!",
    None,
    "",
    " leading and trailing ",
    "tabs\tand\n\nline ends \n mixed  with   runs",
    "don't we've x.. y,. 1. é, ß. 你好, 世界",
    "a <|endoftext|> b",
    "ends of words: a&&& b$!. İ!! क़! ΑΣ.\nNext line,\nand x²!! a_! it's! <|endoftext|>!!",
    "long " * 3000,
]
SCHEMA = "doc_id bigint, text string, start string, ids int"


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns share names with those of the result.
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 1), (0, TEXTS[0], "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected(name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    encoder, want = PieceEncoder(tokenizer_file(name), max_pieces=5), expected(name, 7)
    for _ in range(2):
        for i, text in enumerate(TEXTS):
            assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == want[i][:-1]


def test_pack_covers_every_id_once(docs):
    rows = pack(docs, tokenizer_file("byte_bpe_50k.json"), length=64).collect()
    want = expected("byte_bpe_50k.json", 0)
    by_place = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in by_place:
        assert (r.sequence_id, r.offset) == divmod(at, 64) and r.offset + r.length <= 64
        at += r.length
    for doc_id, ids in want.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        copies = 2 if doc_id == 0 else 1
        assert sum(len(p) for _, p in pieces) == 4 * len(ids) * copies
        joined = b"".join(dict(pieces).values())
        if copies == 1:
            assert np.frombuffer(joined, "<u4").tolist() == ids
    assert sum(r.doc_id is None for r in rows) >= 1


def test_pack_of_nothing(docs):
    assert pack(docs.where("doc_id < 0"), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for values in ([1], [0, 0, 5], [3] * 700, np.cumsum(rng.integers(0, 900, 3000)), np.arange(1000) * 100_000):
        code = EliasFano.encode(np.array(values))
        assert code.decode(len(values)).tolist() == list(values)
        assert [code[i] for i in range(len(values))] == list(values)


def test_store_round_trip(spark, docs, scratch_dir):
    path = f"{scratch_dir}/store"
    write_store(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1, block_ids=50)
    rows = read_store(spark, path).orderBy("start").collect()
    want = expected("word_bpe_49k.json", 1)
    assert [r.doc_id for r in rows] == [None, 0, *range(len(TEXTS))]
    at = 0
    for r in rows:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
        if r.doc_id is not None:
            assert np.frombuffer(bytes(r.ids), "<u4").tolist() == want[r.doc_id]
    crc = read_store(spark, path).where("doc_id = 3").select(F.crc32("ids")).first()[0]
    assert crc == zlib.crc32(np.array(want[3], "<u4").tobytes())
