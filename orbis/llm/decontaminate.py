"""Benchmark passages in documents, found by edit distance.

An item is cut into one run of words more than edits are allowed in it. A near
copy within those edits then holds one of the runs unchanged, so looking up the
runs in a document misses none, whatever the item's length. Every run met is
settled by the exact edit distance between the item and the best matching
passage around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orbis.llm.text import (
    joined_words,
    map_rows,
    shingle_hashes,
    table,
    word_hashes,
    word_spans,
    words,
)

SIMILARITY = 0.8
ITEMS_A_PASS = 20_000
MATCHES = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int, similarity double"


class ItemIndex:
    """The runs of some benchmark items, one table for each length of run."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.items = [(i, word_hashes(words(text))) for i, text in items]
        self.words = [set(hashes.tolist()) for _, hashes in self.items]
        self.similarity = similarity
        runs: dict[int, list[tuple]] = {}
        for number, (_, hashes) in enumerate(self.items):
            if n := len(hashes):
                for part in np.array_split(np.arange(n), self.allowed(n) + 1):
                    key = shingle_hashes(hashes[part], len(part))
                    runs.setdefault(len(part), []).append((key, number, part[:1]))
        self.runs = {size: self._sorted(found) for size, found in runs.items()}

    def allowed(self, n: int) -> int:
        """The most edits in an item of ``n`` words."""
        return int(n * (1 - self.similarity) + 1e-9)

    @staticmethod
    def _sorted(found: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _, _ in found])
        numbers = np.concatenate([np.full(len(k), n) for k, n, _ in found])
        shifts = np.concatenate([s for _, _, s in found])
        order = np.argsort(keys, kind="stable")
        return keys[order], numbers[order], shifts[order]

    @staticmethod
    def _hits(index: tuple, keys: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        known, numbers, shifts = index
        if not len(known):
            return
        first = np.searchsorted(known, keys)
        for i in np.flatnonzero(known[np.minimum(first, len(known) - 1)] == keys):
            for j in range(first[i], np.searchsorted(known, keys[i], "right")):
                yield int(numbers[j]), int(starts[i] - shifts[j])

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of an item's number and the word where it may start."""
        found: set[tuple[int, int]] = set()
        for size, index in self.runs.items():
            if len(hashes) >= size:
                keys = shingle_hashes(hashes, size)
                found.update(self._hits(index, keys, np.arange(len(keys))))
        return found


def best_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Edits, start and end of the passage of ``text`` nearest to ``item``.

    Edits are inserted, left out and replaced words. Among equally near
    passages the one that ends first is taken, then the longest.
    """
    n = len(text)
    across = np.arange(n + 1)
    cost, origin = np.zeros(n + 1, np.int64), across.copy()
    wide = n + 2
    for row, word in enumerate(item, 1):
        # Cost and start in one number, so that a minimum takes both.
        old = cost * wide + origin
        new = np.empty(n + 1, np.int64)
        new[0] = row * wide
        new[1:] = np.minimum(old[:-1] + (text != word) * wide, old[1:] + wide)
        new = np.minimum.accumulate(new - across * wide) + across * wide
        cost, origin = new // wide, new % wide
    end = int(np.argmin(cost))
    return int(cost[end]), int(origin[end]), end


def find_benchmark(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) near to an item (``item_id``, ``text``).

    A match has at most ``1 - similarity`` edits for each word of the item;
    case and the kind of white space don't matter. Returns the nearest passage
    for each document and item: its ``start`` and ``end`` in code points,
    ``edits`` and ``similarity``. Null and empty texts match nothing, repeated
    rows match alike. Items are the stated query set: they go to every task in
    passes of 20,000, whatever their number.
    """
    held = items.select("item_id", "text").where("text is not null").toLocalIterator()
    found = None
    block: list[tuple] = []

    def search(block: list[tuple]) -> DataFrame:
        index = ItemIndex(block, similarity)

        def matches(rows: Iterator[tuple]) -> Iterator[tuple]:
            for group, hashes, bounds in joined_words(rows):
                best: dict[tuple[int, int], tuple] = {}
                for number, at in sorted(index.candidates(hashes)):
                    item_id, item = index.items[number]
                    slack = index.allowed(len(item))
                    middle = min(max(at + len(item) // 2, 0), len(hashes) - 1)
                    for doc in {
                        int(np.searchsorted(bounds, min(max(p, 0), len(hashes) - 1), "right")) - 1
                        for p in (at, middle, at + len(item) - 1)
                    }:
                        low = max(bounds[doc], at - 2 * slack)
                        high = min(bounds[doc + 1], at + len(item) + 2 * slack)
                        # Each word of the item that is missing costs an edit of its own.
                        if len(index.words[number].difference(hashes[low:high].tolist())) > slack:
                            continue
                        edits, start, end = best_passage(item, hashes[low:high])
                        if edits <= slack:
                            passage = edits, int(low + start - bounds[doc]), int(low + end - bounds[doc])
                            best[doc, number] = min(best.get((doc, number), passage), passage)
                for (doc, number), (edits, start, end) in best.items():
                    doc_id, text = group[doc]
                    item_id, item = index.items[number]
                    places = word_spans(text)
                    yield doc_id, item_id, places[start][0], places[end - 1][1], edits, 1 - edits / len(item)

        return map_rows(docs.select("doc_id", "text"), matches, MATCHES)

    for row in held:
        block.append((row.item_id, row.text))
        if len(block) == ITEMS_A_PASS:
            part = search(block)
            found, block = part if found is None else found.unionAll(part), []
    if block or found is None:
        part = search(block)
        found = part if found is None else found.unionAll(part)
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document that holds a near copy of a benchmark item."""
    return find_benchmark(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
