"""Tree concatenation against the tokenizers library on whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orbis.llm.text import tokenizer_file
from orbis.llm.tree_encoding import TreeEncoder, decode, encode

PATH = tokenizer_file("byte_bpe_50k.json")
# Made-up fragments: contractions, runs, marks, wide characters and a special token in the text.
FRAGMENTS = [
    "a", "b", "the", "ing", " the", "'s", "'re", "'", " ", "  ", "\n\n", "\t", "1", "23", "!", "?!", "é", "你好", "　", "\xa0",
    "😀", "́", "aaaa", "    ", "x" * 9, "ab" * 8, "=" * 8, "9" * 12, "<|endoftext|>", "<|", "|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("leaf_chars", [1, 2, 5, 19])
def test_joined_parts_equal_the_whole_text(library, leaf_chars):
    rng, encoder = random.Random(leaf_chars), TreeEncoder(PATH, leaf_chars)
    for _ in range(400):
        text = "".join(rng.choices(rng.sample(FRAGMENTS, rng.choice([3, 6, 30])), k=rng.randint(0, 50)))
        ids = encoder.encode_long(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert encoder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_long_unsplit_text(library):
    rng, encoder = random.Random(5), TreeEncoder(PATH, 300)
    letters = "".join(rng.choices("abcdefghinorst", k=20_000))
    for text in (letters, "a" * 5001, "-" * 3000 + letters, " " * 4000 + "x", "你" * 3000):
        assert encoder.encode_long(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_ids_that_are_no_text(library):
    encoder, rng = TreeEncoder(PATH), random.Random(6)
    for _ in range(200):
        ids = rng.choices(range(300), k=12)
        assert encoder.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_documents_over_several_tasks(spark, library):
    rng = random.Random(7)
    texts = ["", None, "One fish, two fish. " * 400, "".join(rng.choices("aeionst", k=9000)), "short <|endoftext|> text", "a" * 400]
    # Extra columns share names with those of the result.
    rows = [(i, t, [0], 1) for i, t in enumerate(texts)] + [(None, "no id", [0], 1), (2, texts[2], None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, row int").repartition(3)
    found = decode(encode(docs, PATH, part_chars=500), PATH).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((i is None, i or 0) for i, *_ in rows)
    for r in found:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids and r.n_tokens == len(r.ids)
        assert r.text == text
    assert encode(docs.where("doc_id > 99"), PATH).count() == 0
