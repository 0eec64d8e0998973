"""Near-duplicate groups and components against brute force."""

import random
from itertools import combinations

from orbis.llm.components import connected_components
from orbis.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force(texts, size):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def made_up_texts():
    # Words, copies and their edits are made up for the test.
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for i in range(40)}
    for i in range(40, 160):
        words = texts[rng.randrange(8)].split()
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts[i] = " ".join(words).upper() if i % 9 == 0 else " ".join(words)
    passage = " ".join(rng.choices(vocabulary, k=60))
    for i in range(160, 200):
        texts[i] = passage + " " + " ".join(rng.choices(vocabulary, k=rng.randint(0, 25)))
    return texts | {200: "", 201: None, 202: " \n", 203: "one", 204: "ONE", 205: "one two"}


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(None, "one", 0)], "doc_id long, text string, n int")
    rows = near_duplicates(docs, shingle=2).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None}
    assert found == brute_force(texts, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (1, "A b  c d e f"), (2, "x y"), (2, "x y"), (None, "x y"), (None, None), (9, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "x y"), (1, "A b  c d e f"), (2, "x y"), (9, "")]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 1 if i < 100 else 100 for i in [*range(1, 31), *range(100, 140)]}
