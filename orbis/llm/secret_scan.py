"""Secrets in text: known patterns, and other strings that look random.

Three patterns give the base spans. Any other long run of key characters is
tested for randomness. Its encoding (hexadecimal, base 32, letters and digits
of one case, base 64) sets an alphabet. Three tests then ask whether it uses the
alphabet and its kinds of characters as evenly as chance does, whether the kinds
take turns as often, and whether successive characters are as seldom a pair that
is common in ordinary text. Their results are added up to the log odds of a
random string against an ordinary one, with weights for each encoding and
length, so short strings need clearer results. Each string is judged by its own
odds, whatever else the text holds.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.llm.text import column_function, table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KEY_LIKE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}")
BASE_KINDS = ("assign", "access", "hex")

# Letter pairs that are common in English, German, French or Spanish text and in program names.
PAIRS = frozenset(
    "ab ac ad ae ai al am an ap ar as at au be bl bo ca ce ch ci cl co ct da de di do dt ea ec ed ee ef "
    "ei el em en eo ep er es et eu ex fi fo fr ge ha he hh hi hn ho hs ht ic ie if il im in io is it ke "
    "la le lf li ll lo ly ma me mi mo mp na nc nd ne ng nh ni nl nn no nr ns nt od of oi ol om on op or "
    "os ot ou pa pe pl po pr py qu ra re ri rn ro rr rs rt sc se sh si so sp ss st ta te th ti to tr ts "
    "tt tu ty ue ul un ur us ut ux va ve vi wa wh wi yp zu".split()
)
# Per encoding: what a string in it looks like, how many letters, digits, capitals
# beside small letters and other signs it has, and the weights of 1, of the root of
# the length and of the results of randomness_tests. The weights are a logistic
# regression of drawn keys against ordinary strings: names, paths and words run
# together from source code and from texts in four languages, and plain numbers.
ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), (6, 10, 0, 0), (12.21, 0.31, -1.54, -2.36, 1.52, -0.68)),
    (re.compile(r"[A-Z2-7]+"), (26, 6, 0, 0), (4.57, 3.21, -0.33, -0.67, 4.55, -5.27)),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), (26, 10, 0, 0), (3.81, 3.05, -0.33, -0.96, 3.8, -5.15)),
    (re.compile(r".+"), (26, 10, 26, 2), (3.25, 2.88, -0.01, -2.11, 2.89, -5.08)),
)


def randomness_tests(string: str, sizes: tuple[int, ...]) -> list[float]:
    """How far ``string`` is from a random one, by the root of its length.

    ``sizes`` has the number of letters, digits, capitals beside small letters
    and other signs in the alphabet. Returns the chi-squared values of the
    characters and of their kinds, the surplus of changes between kinds, and
    the number of successive characters that are a common pair, equal or
    neighbours in the alphabet.
    """
    if not sizes[2]:
        string = string.lower()
    n, k, root = len(string), sum(sizes), math.sqrt(len(string))
    codes = np.frombuffer(string.encode("ascii"), np.uint8).astype(int)
    counts = np.bincount(codes, minlength=128)
    kind = np.full(128, 3)
    kind[97:123], kind[48:58], kind[65:91] = 0, 1, 2
    kinds = kind[codes]
    shares = np.array(sizes) / k
    expected = n * shares[shares > 0]
    uneven = k / n * float(counts @ counts) - n
    uneven_kinds = float(((np.bincount(kinds, minlength=4)[shares > 0] - expected) ** 2 / expected).sum())
    changes = int((kinds[1:] != kinds[:-1]).sum()) - (n - 1) * (1 - float(shares @ shares))
    near = np.abs(np.diff(codes)) <= 1
    low = string.lower()
    usual = sum(by or low[i : i + 2] in PAIRS for i, by in enumerate(near.tolist()))
    return [min(uneven / root, 60.0), min(uneven_kinds / root, 20.0), changes / root, usual / root]


def random_log_odds(string: str) -> float:
    """Log odds that ``string`` is random, if as many strings are random as ordinary."""
    string = string.rstrip("=")
    sizes, weights = next((s, w) for p, s, w in ENCODINGS if p.fullmatch(string))
    return float(np.dot(weights, [1, math.sqrt(len(string)), *randomness_tests(string, sizes)]))


def find_spans(text: str | None, false_discovery: float = 0.02) -> list[str]:
    """All spans of ``text`` as ``kind:start:end`` in code points, end exclusive.

    Sorted by start, then kind: ``assign``, ``access``, ``hex``, ``random``.
    Random-looking strings inside another span are left to that span, and are
    reported if the chance that they are ordinary is at most ``false_discovery``.
    A null or empty text has none.
    """
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = found.copy()
    least = math.log((1 - false_discovery) / false_discovery)
    found += [
        (m.start(), 3, m.end())
        for m in KEY_LIKE.finditer(text)
        if not any(start < m.end() and m.start() < end for start, _, end in base) and random_log_odds(m[0]) >= least
    ]
    kinds = (*BASE_KINDS, "random")
    return [f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``spans`` of :func:`find_spans` for each row of ``docs``."""
    spans = column_function(docs.sparkSession, find_spans, "array<string>")
    return docs.select("doc_id", spans("text").alias("spans"))


def redact(text: str | None, mask: str = "[SECRET]") -> str | None:
    """``text`` with ``mask`` in place of each secret; overlapping spans become one."""
    spans = sorted(tuple(map(int, s.split(":")[1:])) for s in find_spans(text))
    if not spans:
        return text
    out, at = [], 0
    for start, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; every row stays."""
    return docs.withColumn("text", column_function(docs.sparkSession, redact, "string")("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all stored documents: counts by kind, a digest of the pattern spans, and all spans."""

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: F.startswith(span, F.lit(f"{kind}:")))

    base = F.filter("spans", lambda span: ~F.startswith(span, F.lit("random:")))
    return scan_secrets(table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )
