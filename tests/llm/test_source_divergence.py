"""The comparison of sources against a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orbis.llm import source_divergence as sd

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, source string, rank string"


def divergence(p, q):
    return (p - q) ** 2 // (p + q)


def brute_force(rows, min_docs, top):
    documents, occurrences = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(found))
        occurrences[lang or "", source or ""].update(found)
    out = set()
    for lang, counts in documents.items():
        kept = [t for t, n in counts.items() if n >= min_docs]

        def shares(n, kept=kept):
            return {t: 1 + 10**9 * (n[t] + 2) // (sum(n[t] for t in kept) + 2 * len(kept)) for t in kept}

        groups = {s: n for (at, s), n in occurrences.items() if at == lang}
        whole = shares(sum(groups.values(), Counter()))
        for source, n in groups.items():
            own = shares(n)
            others = {s: shares(m) for s, m in groups.items() if s != source}
            pairs = sorted((-sum(divergence(own[t], o[t]) for t in kept), s) for s, o in others.items())
            terms = sorted((-divergence(own[t], whole[t]), t.encode()) for t in kept if n[t] and own[t] > whole[t])
            out |= {(lang, source, "pair", s, -v, i) for i, (v, s) in enumerate(pairs, 1)}
            out |= {(lang, source, "term", t.decode(), -v, i) for i, (v, t) in enumerate(terms[:top], 1)}
    return out


def made_up_rows():
    rng = random.Random(2)
    vocabulary = ["a", "Été", "été", "word", "Word", "wordy", "wordier", "你好", "x" * 70, "x" * 71, "tail-end", "I'd", "2nd"]
    vocabulary += ["".join(rng.choices("abc", k=rng.randint(1, 20))) for _ in range(300)]
    rows = []
    for i in range(300):
        lang = rng.choice(["en", "en", "fr", None])
        text = " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))
        rows.append((i, text, lang, rng.choice(["s1", "s1", "s2", "s3", None]), "x"))
    rows += [rows[5]] * 3 + [(None, None, "de", "s1", None), (1, "", "de", "s2", None), (2, "rare", "en", "silent", None)]
    return rows


@pytest.mark.parametrize("first_length", [1, 6])
def test_equals_brute_force(spark, monkeypatch, first_length):
    monkeypatch.setattr(sd, "BLOCK_TERMS", 7)
    frequent = sd.frequent_terms
    monkeypatch.setattr(sd, "frequent_terms", lambda docs, n: frequent(docs, n, first_length))
    rows = made_up_rows()
    found = sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), min_docs=5, top=4)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 5, 4)


def test_released_counts_and_a_full_bitmap_change_nothing():
    texts, full = [b"abcdef abcxyz-Abcdef ab", b"abcd abcdefg q"] * 3, b"\xff" * (sd.FILTER_BITS // 8)
    for max_held in (1, 99):
        sums = Counter()
        for _, terms, numbers in sd.count_prefixes((("en", t) for t in texts), 3, 6, full, max_held):
            sums.update(dict(zip(terms, numbers, strict=True)))
        assert sums == {b"abcdef": 6, b"abcxyz": 3, b"abcd": 3}
        sums = Counter()
        for *_, terms, numbers in sd.count_occurrences((("en", "s", t) for t in texts), full, max_held):
            sums.update(dict(zip(terms, numbers, strict=True)))
        assert sums[b"abcdef"] == 6 and sums[b"q"] == 3


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 1, 10**15 - 7, 10**15]), np.int64(10**15)
    assert sd.smoothed(counts, total).tolist() == [1 + 10**9 * int(c) // 10**15 for c in counts]


def test_no_documents(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
