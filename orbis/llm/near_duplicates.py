"""Groups of near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least 0.8. Candidates come from 256 hash tables, whose keys
combine each of 16 keys of one small collection with each of 16 of another:
32 keys of 4 hashes, 128 MinHash values in all, where 256 independent keys of
8 would take 2,048. A pair at 0.8 shares no table in one of 2,000 cases.

Documents with equal sets are joined first, so copies cost one comparison. In
each table a few leaders are then compared with the rest, which settles most of
any large group with few pairs. Only where a table still holds documents of
different groups are those compared with each other, within the task that holds
them, so that links leave it and not pairs. Every link is confirmed on the full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.llm.components import connected_components
from orbis.llm.text import MIX_1, map_rows, maybe_named, shingle_hashes, stored, table, word_hashes, words

KEYS = 16
ROWS = 4
HASHES = 2 * KEYS * ROWS
TILE = 2048
SETS = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct shingles of ``text`` as 64-bit hashes, sorted."""
    return np.unique(shingle_hashes(word_hashes(words(text)), shingle))


def _multipliers() -> np.ndarray:
    return np.random.default_rng(17).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The MinHash values of a set, 1,024 shingles at a time."""
    out = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(out, (shingles[at : at + 1024, None] * multipliers).min(axis=0), out=out)
    return out


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: size and digest of its set, and its 32 banding keys."""

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        multipliers = _multipliers()
        slots = np.arange(2 * KEYS, dtype=np.uint64)
        for doc_id, text in rows:
            found = shingle_set(text, shingle)
            if not len(found):
                yield doc_id, 0, None, None
                continue
            minima = signature(found, multipliers)
            keys = slots.copy()
            for row in minima.reshape(2 * KEYS, ROWS).T:
                keys = (keys ^ row) * MIX_1
                keys ^= keys >> np.uint64(31)
            yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), keys.astype(np.int64).tolist()

    return stored(map_rows(docs.select("doc_id", "text"), describe, SETS), "shingle-sets")


def hash_tables(sets: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id``, ``n_shingles`` for each table entry that may meet another.

    A key held by one document rules out 16 tables, so most documents drop out
    before any pair of keys is formed.
    """
    keys = sets.select("doc_id", "n_shingles", F.posexplode("keys").alias("slot", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    alive = (
        keys.join(shared, "key", "left_semi")
        .groupBy("doc_id", "n_shingles")
        .agg(F.collect_list(F.struct("slot", "key")).alias("keys"))
    )
    first = F.explode(F.filter("keys", lambda k: k["slot"] < KEYS)).alias("first")
    second = F.explode(F.filter("keys", lambda k: k["slot"] >= KEYS)).alias("second")
    return (
        alive.select("doc_id", "n_shingles", "keys", first)
        .select("doc_id", "n_shingles", "first", second)
        .select(
            F.xxhash64("first.key", "second.key").alias("bucket"),
            F.col("first.slot").alias("slot"),
            F.col("first.key").alias("key"),
            "doc_id",
            "n_shingles",
        )
    )


def leader_pairs(tables: DataFrame, percent: int) -> DataFrame:
    """Each document with its tables' leaders: the smallest set and the smallest id.

    If sets differ by parts of their own around a common part, the smallest is
    the one most like all others.
    """
    leaders = tables.groupBy("bucket").agg(
        F.min(F.struct("n_shingles", "doc_id")).alias("smallest"),
        F.min(F.struct("doc_id", "n_shingles")).alias("first"),
        F.count("*").alias("n"),
    )
    met = tables.join(leaders.where("n > 1"), "bucket")
    pairs = met.select(
        "doc_id",
        "n_shingles",
        F.explode(
            F.array(*(F.struct(F.col(c)["doc_id"].alias("id"), F.col(c)["n_shingles"].alias("n")) for c in ("smallest", "first")))
        ).alias("leader"),
    )
    near = F.least("leader.n", "n_shingles") * 100 >= F.greatest("leader.n", "n_shingles") * percent
    return pairs.where(near & (F.col("leader.id") != F.col("doc_id"))).select(
        F.greatest("doc_id", "leader.id").alias("a"), F.least("doc_id", "leader.id").alias("b")
    ).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    pairs = stored(pairs, "candidate-pairs")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    both = pairs
    for side in ("a", "b"):
        named = maybe_named(texts, pairs.select(F.col(side).alias("doc_id")))
        both = both.join(named.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, held = None, np.empty(0, np.uint64)
        for a, text_a, b, text_b in rows:
            if b != last:
                last, held = b, shingle_set(text_b, shingle)
            other = shingle_set(text_a, shingle)
            common = len(np.intersect1d(held, other, assume_unique=True))
            if 100 * common >= percent * (len(held) + len(other) - common):
                yield a, b

    return map_rows(both.select("a", "text_a", "b", "text_b"), compare, "a bigint, b bigint", batch=64)


def remaining_links(
    tables: DataFrame, groups: DataFrame, docs: DataFrame, shingle: int, percent: int
) -> DataFrame:
    """Links between documents that share a table but not a group.

    Documents meet by the first half of their table's key, of which each has 16
    and not 256. A pair that shares several halves is compared under the first.
    Where many documents share one they are compared in tiles, so no task holds
    them all.
    """
    labelled = tables.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component_id", "doc_id"))
    mixed = (
        labelled.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    )
    entries = stored(
        labelled.join(mixed.select("bucket"), "bucket", "left_semi").select("slot", "key", "doc_id", "group").distinct(),
        "mixed-groups",
    )

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        multipliers = _multipliers()
        for doc_id, text in rows:
            found = shingle_set(text, shingle)
            yield doc_id, found.tobytes(), signature(found, multipliers).tobytes()

    texts = maybe_named(docs.select("doc_id", "text").where("doc_id is not null"), entries)
    texts = texts.join(entries.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = map_rows(texts.dropDuplicates(["doc_id"]), describe, "doc_id bigint, shingles binary, signature binary")
    sizes = entries.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    met = (
        entries.join(sizes, "key")
        .withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .join(stored(sets, "mixed-sets"), "doc_id")
        .select(
            "key",
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
            "slot",
            "tile",
            "doc_id",
            "group",
            "shingles",
            "signature",
        )
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
    )

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        block: list[tuple] = []
        for row in rows:
            if block and row[:3] != block[0][:3]:
                yield from _links(block, percent)
                block = []
            block.append(row)
        if block:
            yield from _links(block, percent)

    return map_rows(met, compare, "a bigint, b bigint")


def _links(block: list[tuple], percent: int) -> Iterator[tuple]:
    """Links that join the groups among the documents of one half key."""
    _, (low, *_), (high, *_), (slot, *_), tiles, ids, group, shingles, signatures = zip(*block, strict=True)
    tile, group = np.array(tiles), np.array(group)
    sets = [np.frombuffer(s, np.uint64) for s in shingles]
    sizes = np.array([len(s) for s in sets])
    values = np.frombuffer(b"".join(signatures), np.uint64).reshape(-1, HASHES)
    # Five standard deviations below the similarity asked for, which fewer than one link in a million misses.
    share = percent / 100
    least_equal = HASHES * share - 5 * np.sqrt(HASHES * share * (1 - share))
    labels, counts = np.unique(group, return_counts=True)
    # A pair of different groups has a document outside the largest one.
    for i in np.flatnonzero(group != labels[counts.argmax()]):
        apart = group != group[i]
        if low != high:
            apart &= tile != tile[i]
        apart &= np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent
        near = np.flatnonzero(apart)
        equal = values[near] == values[i]
        alike = equal.sum(axis=1)
        keys = equal.reshape(-1, 2 * KEYS, ROWS).all(axis=2)
        met_here = (keys[:, :KEYS].argmax(axis=1) == slot) & keys[:, KEYS:].any(axis=1) & (alike >= least_equal)
        for j in near[met_here][np.argsort(-alike[met_here], kind="stable")]:
            if group[i] == group[j]:
                continue
            a, b = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * common >= percent * (len(a) + len(b) - common):
                yield ids[i], ids[j]
                group[group == group[j]] = group[i]


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles`` (the size of its set), ``component_id``
    (the smallest id that links lead to, its own included) and ``kept`` (true
    for that document). Words are what stands between ASCII white space, with
    A-Z in lower case. A text of fewer than ``shingle`` words is one shingle;
    null texts and texts without words have none and are linked with nothing.
    Rows that repeat an id share a group. A row without an id is in no group
    and kept.
    """
    sets = shingle_sets(docs, shingle)
    full = sets.where("n_shingles > 0 and doc_id is not null")
    equal = full.groupBy("digest").agg(F.min("doc_id").alias("same_as"))
    distinct = stored(
        full.join(equal.select(F.col("same_as").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "distinct-sets",
    )
    tables = stored(hash_tables(distinct), "hash-tables")
    links = stored(confirmed(leader_pairs(tables, percent), docs, shingle, percent), "links")
    groups = connected_components(links)
    more = stored(remaining_links(tables, groups, docs, shingle, percent), "more-links")
    groups = connected_components(links.unionAll(more))

    of_set = equal.join(groups.withColumnRenamed("doc_id", "same_as"), "same_as", "left").select(
        "digest", F.coalesce("component_id", "same_as").alias("component_id")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    found = sets.join(of_set, "digest", "left").withColumn("component_id", own)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, and all rows without an id."""
    kept = near_duplicates(docs, shingle, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    numbered = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return numbered.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents by pairs of words."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle=2)
