"""Toxicity, nearest neighbours, preference pairs and the pipeline on small rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from orbis.llm.neighbours import _best_of_task, nearest_neighbours
from orbis.llm.preferences import format_preferences
from orbis.llm.toxicity import train_toxicity

TURNS = "conv_id long, turn long, role string, text string"


def test_toxicity_on_held_out_rows(spark):
    # The insults are made-up words.
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    bad = ["zorky", "vrumpish", "quzzle", "wobbert"]
    rows = []
    for i in range(700):
        words = rng.choices(plain, k=rng.randint(5, 60))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(bad)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 7)], "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.where("doc_id < 500 or doc_id >= 900"))
    scores = {r.doc_id: (r._toxicity, r.toxic) for r in model.score(table).collect()}
    assert all(0 <= s <= 1 for s, _ in scores.values())
    held_out = [(s >= 0.5) == bool(t) for i, (s, t) in scores.items() if 500 <= i < 900]
    assert np.mean(held_out) > 0.95


def test_rare_toxicity_is_learned(spark):
    # The insults are made-up words; one text in 100 holds some.
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = []
    for i in range(12_000):
        words = rng.choices(plain, k=rng.randint(10, 40))
        if i % 100 == 0:
            words[:2] = rng.choices(["zorky", "vrumpish", "quzzle"], k=2)
        rows.append((i, " ".join(words), int(i % 100 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.where("doc_id < 10000"), max_labelled=400)
    scored = model.score(table.where("doc_id >= 10000")).collect()
    assert sum(r._toxicity >= 0.5 for r in scored if r.toxic) >= 18
    assert sum(r._toxicity >= 0.5 for r in scored if not r.toxic) <= 5


def test_labels_of_other_documents_change_nothing(spark):
    # The insults are made-up words.
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(200)]
    rows = [(i, " ".join([*rng.choices(plain, k=20), *["zorky"] * (i % 3 == 0)]), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    others = spark.range(1000, 200_000).selectExpr("id doc_id", "int(id % 2) toxic")
    scores = [
        {r.doc_id: r._toxicity for r in train_toxicity(table.drop("toxic"), known, max_labelled=300).score(table).collect()}
        for known in (labels, labels.unionAll(others))
    ]
    assert scores[0] == scores[1] and len(set(scores[0].values())) > 1


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r._toxicity for r in train_toxicity(docs, labels).score(docs).collect()] == [0.0, 0.0]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype("float32").astype(float)
    vectors[100:160] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        likeness = np.round(unit @ unit[query], 12)
        likeness[query] = -2
        want = np.lexsort((np.arange(1500), -likeness))[:5].tolist()
        got = [r for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(float(unit[query] @ unit[r.vec_id])) for r in got)
        hits += len({r.vec_id for r in got} & set(want))
        if query in (50, 100):
            assert [r.vec_id for r in got] == want
    assert len(found) == 150 and hits >= 0.9 * 150
    assert nearest_neighbours(table.where("vec_id < 0"), table).count() == 0


def test_best_of_task_in_any_portions():
    # Few distinct scores, so that ties and repeated finds are common.
    rng = random.Random(4)
    score = {(q, v): rng.randint(0, 5) / 5 for q in range(9) for v in range(30)}
    found = rng.choices(sorted(score), k=600)
    columns = ([q for q, _ in found], [v for _, v in found], [score[f] for f in found])
    whole = pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), columns)))
    want = {(q, v) for q in range(9) for v in sorted({v for p, v in found if p == q}, key=lambda v: (-score[q, v], v))[:5]}
    for held_rows in (10, 100, 10_000):
        parts = list(_best_of_task((whole.slice(at, 7) for at in range(0, 600, 7)), 5, held_rows))
        got = {(r["query_id"], r["vec_id"]) for part in parts for r in part.to_pylist()}
        assert got >= want and (held_rows < 10_000 or got == want)
    assert list(_best_of_task(iter([whole.slice(0, 0)]), 5)) == []


def test_preferences(spark):
    # The turns are made up for the test.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (2, 0, "user", "same"), (3, 0, "user", None), (3, 0, "user", None)]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "?"), (2, 0, "user", "same"), (None, 0, "user", "x")]
    found = format_preferences(spark.createDataFrame(chosen, TURNS), spark.createDataFrame(rejected, TURNS))
    rows = {r.conv_id: r for r in found.collect()}
    assert rows[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [(t.text, t.trained) for t in rows[1].chosen] == [("<|im_start|>assistant\ngood<|im_end|>\n", True)]
    assert [t.trained for t in rows[1].rejected] == [True, False]
    assert rows[2].n_prompt_turns == 1 and rows[2].chosen == rows[2].rejected == []
    assert len(rows[3].chosen) == 1 and rows[3].rejected == [] and len(rows) == 3


def test_long_conversation_spans_rows(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(150)]
    other = [*turns[:100], (1, 100, "user", "else")]
    rows = format_preferences(spark.createDataFrame(turns, TURNS), spark.createDataFrame(other, TURNS)).orderBy("part").collect()
    assert [r.n_prompt_turns for r in rows] == [64, 36, 0]
    assert sum(len(r.chosen) for r in rows) == 50 and sum(len(r.rejected) for r in rows) == 1


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    stages = dict(corpus_pipeline.STAGES)
    clean = docs.limit(0)
    for name in ("toxicity", "near_duplicates", "decontamination", "secrets"):
        out = stages[name](spark, clean, sf0001)
        assert out.columns == docs.columns and out.count() == 0
