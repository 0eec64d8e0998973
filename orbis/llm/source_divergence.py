"""How the sources of each language differ in their words.

Only terms in enough documents of a language count. They are found by iceberg
prefix refinement: a first level counts the documents of short byte prefixes,
and each further level extends only prefixes that are in enough documents. A
term is complete at the first level that is longer than it, so most rare and
junk terms of a corpus are dropped with a prefix and never counted whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbis.llm.text import map_rows, slot_bitmap, stored, table

# Letters and bytes beyond ASCII stand in terms, A-Z in lower case; all else parts them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
SCALE = 10**9
FILTER_BITS = 1 << 26  # of the bitmaps of frequent prefixes and terms, 8 MB
BLOCK_TERMS = 2048
FINDINGS = "lang string, source string, part string, item string, value bigint"


class Frequent(dict):
    """Whether a prefix of a language may be frequent, by its place in a bitmap."""

    def __init__(self, lang: str, bitmap: bytes):
        self.start, self.bitmap = crc32(lang.encode() + b"\0"), bitmap

    def __missing__(self, prefix: bytes) -> int:
        at = crc32(prefix, self.start) % FILTER_BITS
        found = self[prefix] = self.bitmap[at >> 3] >> (at & 7) & 1
        return found


def slot(prefix: str) -> Column:
    """The place of ``prefix`` and its ``lang`` in a bitmap, as in :class:`Frequent`."""
    return F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), F.col(prefix))) % FILTER_BITS


def released(counts: dict[tuple, Counter], size: int = 4096) -> Iterator[tuple]:
    """All counts in lists of up to ``size`` terms and numbers, after which ``counts`` is empty."""
    for group, found in counts.items():
        terms, numbers = list(found), list(found.values())
        for at in range(0, len(terms), size):
            yield *group, terms[at : at + size], numbers[at : at + size]
    counts.clear()


def term_counts(docs: DataFrame, count: Callable[[Iterator[tuple]], Iterator[tuple]], groups: list[str]) -> DataFrame:
    """The sums over all tasks of what ``count`` finds in ``groups`` and ``text``: ``groups``, ``term`` and ``n``."""
    schema = "".join(f"{g} string, " for g in groups) + "terms array<binary>, numbers array<bigint>"
    lists = map_rows(docs.select(*groups, "text"), count, schema, out_batch=64)
    found = lists.select(*groups, F.inline(F.arrays_zip("terms", "numbers")).alias("term", "n"))
    return found.groupBy(*groups, "term").agg(F.sum("n").alias("n"))


def count_prefixes(
    rows: Iterator[tuple], settled: int, length: int, bitmap: bytes, max_held: int = 1_000_000
) -> Iterator[tuple]:
    """Documents of each prefix of ``length`` bytes, and of each shorter term, in one task.

    Only terms of at least ``settled`` bytes are looked at whose prefix of that
    length is in ``bitmap``; shorter ones were complete before.
    """
    counts: dict[tuple, Counter] = defaultdict(Counter)
    frequent: dict[str, Frequent] = {}
    for lang, text in rows:
        terms = set(text.translate(TERM_BYTES).split())
        if settled:
            known = frequent.get(lang)
            if known is None or len(known) > max_held:
                known = frequent[lang] = Frequent(lang, bitmap)
            found = {t[:length] for t in terms if len(t) >= settled and known[t[:settled]]}
        else:
            found = {t[:length] for t in terms}
        counts[(lang,)].update(found)
        if sum(map(len, counts.values())) > max_held:
            yield from released(counts)
    yield from released(counts)


def count_occurrences(rows: Iterator[tuple], bitmap: bytes, max_held: int = 1_000_000) -> Iterator[tuple]:
    """Occurrences by source of each term in ``bitmap``, in one task."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    frequent: dict[str, Frequent] = {}
    for lang, source, text in rows:
        known = frequent.get(lang)
        if known is None or len(known) > max_held:
            known = frequent[lang] = Frequent(lang, bitmap)
        counts[lang, source].update([t for t in text.translate(TERM_BYTES).split() if known[t]])
        if sum(map(len, counts.values())) > max_held:
            yield from released(counts)
    yield from released(counts)


def frequent_terms(docs: DataFrame, min_docs: int, first_length: int = 6) -> DataFrame:
    """``lang`` and ``term`` (binary) of the terms in at least ``min_docs`` documents of their language.

    The texts are read once per level, and levels double in length, so that
    three or four cover ordinary words.
    """
    context = docs.sparkSession.sparkContext
    levels, settled, length, bitmap = [], 0, first_length, context.broadcast(b"")
    while True:

        def count(rows: Iterator[tuple], settled: int = settled, length: int = length, bitmap=bitmap) -> Iterator[tuple]:
            return count_prefixes(rows, settled, length, bitmap.value)

        counted = term_counts(docs, count, ["lang"])
        level = stored(counted.where(F.col("n") >= min_docs).select("lang", "term"), "frequent-prefixes")
        levels.append(level.where(F.length("term") < length))
        prefixes = level.where(F.length("term") == length)
        if prefixes.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        bitmap = context.broadcast(slot_bitmap(prefixes.withColumn("slot", slot("term")), "slot", FILTER_BITS))
        settled, length = length, 2 * length


def frequent_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """The frequent terms with their ``counts``, an array of ``source`` and ``n`` (occurrences)."""
    terms = frequent_terms(docs, min_docs)
    bitmap = slot_bitmap(terms.withColumn("slot", slot("term")), "slot", FILTER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    by_source = term_counts(docs, lambda rows: count_occurrences(rows, shared.value), ["lang", "source"])
    by_term = by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"))
    # Terms that only share a place in the bitmap with a frequent one go here.
    return stored(by_term.join(terms, ["lang", "term"], "left_semi"), "frequent-terms")


def smoothed(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / total), exactly, for 0 <= counts <= total < 9.2e15.

    Long division in steps of 1,000, so that no step leaves 64 bits.
    """
    share, rest = np.divmod(counts, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digit
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(rows: Iterator[tuple], totals: dict[str, tuple[int, dict[str, int]]], top: int) -> Iterator[tuple]:
    """One task's share of each pair's value, and its ``top`` terms of each group.

    ``totals`` has the number of terms and the occurrences by source per
    language. Terms are handled in blocks, as a matrix with a column per source.
    """
    waiting: dict[str, list] = defaultdict(list)
    pairs: dict[str, np.ndarray] = {}
    best: dict[tuple, list] = defaultdict(list)

    def compare(lang: str) -> None:
        n_terms, by_source = totals[lang]
        column = {source: i for i, source in enumerate(by_source)}
        terms = waiting.pop(lang)
        counts = np.zeros((len(terms), len(column)), np.int64)
        for i, (_, found) in enumerate(terms):
            for entry in found:
                counts[i, column[entry["source"]]] = entry["n"]
        sizes = np.fromiter(by_source.values(), np.int64)
        shares = smoothed(counts + 2, sizes + 2 * n_terms)
        whole = smoothed(counts.sum(axis=1) + 2, np.int64(sizes.sum() + 2 * n_terms))
        sums = pairs.setdefault(lang, np.zeros((len(column), len(column)), np.int64))
        for source, i in column.items():
            own = shares[:, i]
            sums[i] += divergence(own[:, None], shares).sum(axis=0)
            over = np.flatnonzero((counts[:, i] > 0) & (own > whole))
            values = divergence(own[over], whole[over]).tolist()
            found = [(-value, terms[at][0]) for value, at in zip(values, over.tolist(), strict=True)]
            best[lang, source] = sorted(best[lang, source] + found)[:top]

    for lang, term, counts in rows:
        waiting[lang].append((term, counts))
        if len(waiting[lang]) == BLOCK_TERMS:
            compare(lang)
    for lang in list(waiting):
        compare(lang)
    for lang, sums in pairs.items():
        for source, values in zip(totals[lang][1], sums.tolist(), strict=True):
            for other, value in zip(totals[lang][1], values, strict=True):
                if other != source:
                    yield lang, source, "pair", other, value
    for (lang, source), found in best.items():
        for value, term in found:
            yield lang, source, "term", term.decode("utf-8", "replace"), -value


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of all sources of each language.

    ``docs`` has ``text``, ``lang`` and ``source``, where null equals an empty
    string; other columns are ignored, and repeated rows are documents of their
    own. Terms are runs of letters (A-Z in lower case) and characters beyond
    ASCII; those in at least ``min_docs`` documents of a language count there.
    A term's share in a source or language is smoothed by two occurrences and
    scaled to 10^9 in whole numbers.

    Rows with ``part`` = ``pair`` give, for each other source of the language as
    ``item``, the sum over all terms of the squared difference of shares over
    their sum, 0 if no term counts. Rows with ``part`` = ``term`` give the
    ``top`` terms that a source uses more than its language as a whole. ``rank``
    orders each, ties by ``item``. An empty table gives no rows.

    Every task gets one number per source, and holds one per pair of sources,
    of which the result has a row each.
    """
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source", "text")}
    docs = docs.select(text["lang"].alias("lang"), text["source"].alias("source"), text["text"].cast("binary").alias("text"))
    terms = frequent_counts(docs, min_docs)
    counts = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
        .join(counts.agg(F.sum("c.n").alias("n")), ["lang", "source"], "left")
        .fillna(0)
    )
    totals: dict[str, tuple[int, dict[str, int]]] = {}
    for lang, source, n_terms, n in groups.orderBy("lang", "source").toLocalIterator():
        totals.setdefault(lang, (n_terms, {}))[1][source] = n
    shared = docs.sparkSession.sparkContext.broadcast(totals)
    found = map_rows(terms, lambda rows: compare_sources(rows, shared.value, top), FINDINGS)
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    silent = groups.where("n_terms = 0").select("lang", "source")
    others = silent.withColumnRenamed("source", "item")
    nothing = silent.join(others, "lang").where("source != item").selectExpr("lang", "source", "'pair' part", "item", "0L value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.unionByName(nothing).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison of all sources of the stored documents."""
    return source_divergence(table(spark, tables_dir, "documents"))
