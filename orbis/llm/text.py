"""Helpers shared by the text operators: stored intermediate tables, Arrow
batches as Python rows, word hashes and tokenization."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbis.session import new_run_dir

MIX_1 = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and
    return it as read from there, so that no later step recomputes it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_PREPARED: set[str] = set()
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ready the session's Python workers for whole texts, once a session.

    They get this package, so that they import it and keep its memory of known
    pieces between tasks. Arrow batches shrink from Spark's usual 10,000 rows to
    1,000, as a batch of texts takes memory on both sides; a number that the
    session sets itself stays.
    """
    context = spark.sparkContext
    if context.applicationId not in _PREPARED:
        if spark.conf.get(ARROW_ROWS, "10000") == "10000":
            spark.conf.set(ARROW_ROWS, "1000")
        package = Path(__file__).resolve().parents[1]
        folder = Path(tempfile.mkdtemp(prefix="orbis-package-"))
        with ZipFile(folder / "orbis-package.zip", "w") as archive:
            for file in sorted(package.rglob("*.py")):
                archive.write(file, file.relative_to(package.parent))
        context.addPyFile(str(folder / "orbis-package.zip"))
        _PREPARED.add(context.applicationId)


def map_rows(
    df: DataFrame,
    rows: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch: int = 512,
    out_batch: int = 512,
) -> DataFrame:
    """Apply ``rows`` to each partition's rows as tuples of Python values.

    Rows travel as Arrow batches and become Python objects ``batch`` rows at a
    time, so memory holds a few long texts and never a whole partition;
    ``out_batch`` rows go back together.
    """
    prepare_workers(df.sparkSession)
    out_schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out_schema)

        def values() -> Iterator[tuple]:
            for b in batches:
                for at in range(0, b.num_rows, batch):
                    part = b.slice(at, batch)
                    yield from zip(*(c.to_pylist() for c in part.columns), strict=True)

        held: list[tuple] = []
        for row in rows(values()):
            held.append(row)
            if len(held) == out_batch:
                yield _record_batch(held, arrow)
                held = []
        if held:
            yield _record_batch(held, arrow)

    return df.mapInArrow(run, out_schema)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words, in text order.

    A text with fewer words gives one hash of its whole sequence, an empty
    one none.
    """
    size = min(size, len(hashes))
    if not size:
        return hashes[:0]
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * MIX_1 + hashes[i : i + n]
        out ^= out >> np.uint64(29)
        out *= MIX_2
    return out ^ (out >> np.uint64(32))


class _Pieces(dict):
    """Ids by piece; pieces looked up in vain are noted in ``unknown``."""

    def __init__(self) -> None:
        self.unknown: list[str] = []

    def __missing__(self, piece: str) -> None:
        self.unknown.append(piece)


class PieceEncoder:
    """Token ids of whole texts, looked up piece by piece.

    The vocabularies in use never join text across a single space between two
    other characters, so a text is cut there and each distinct piece is
    encoded by the ``tokenizers`` library once. The memory for pieces is
    emptied when full, which changes no result.
    """

    # White space other than single spaces and line ends is left to slow_pieces.
    UNUSUAL = re.compile(r"[^\S \n]")
    # Punctuation at the end of a piece, after a Latin letter or digit. Other letters
    # and I with a dot may end in a mark once normalized; <, > and | occur in special tokens.
    MARKS = re.compile(r"(?<=[^\W_\u0130\u0250-\U0010ffff])[!-/:;=?@\[-`{}~]+\Z")
    SEPARATOR = "<|endoftext|>"

    def __init__(self, path: str, max_pieces: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(self.SEPARATOR)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.max_pieces = max_pieces
        self.starts, self.inner = _Pieces(), _Pieces()
        self._marks = lru_cache(10_000)(lambda marks: self._encode([marks])[0])
        normalizer = self.tokenizer.normalizer
        self.line_ends_are_spaces = normalizer is not None and normalizer.normalize_str("\n") == " "

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. They are encoded as one text, between separators."""
        if not pieces:
            return []
        if self.separator is None or self.SEPARATOR in (joined := self.SEPARATOR.join(pieces)) and (
            joined.count(self.SEPARATOR) != len(pieces) - 1
        ):
            found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            return [np.array(e.ids, self.dtype).tobytes() for e in found]
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.dtype)
        ends = [*np.flatnonzero(ids == self.separator).tolist(), len(ids)]
        data, size = ids.tobytes(), self.dtype.itemsize
        return [data[a * size : b * size] for a, b in zip([0, *(e + 1 for e in ends)], ends, strict=False)]

    def _learn(self, new: list[str], known: _Pieces, before: str) -> dict[str, bytes]:
        """The ids of pieces not met before. Punctuation after a letter never
        joins it in one token, so the word before it may be known."""
        marks = {p: found.start() for p in new if (found := self.MARKS.search(p))}
        words = dict.fromkeys(p[: marks.get(p)] for p in new)
        unmet = [w for w in words if w not in known]
        ids = dict(zip(unmet, self._encode([before + w for w in unmet]), strict=True))
        for piece, at in marks.items():
            word = piece[:at]
            ids[piece] = (ids[word] if word in ids else known[word]) + self._marks(piece[at:])
        return ids

    def _look_up(self, pieces: list[str], known: _Pieces, before: str) -> bytes:
        """The ids of ``pieces``, each with ``before`` in front."""
        found = list(map(known.__getitem__, pieces))
        if known.unknown:
            new, known.unknown = list(dict.fromkeys(known.unknown)), []
            if len(known) > self.max_pieces:
                known.clear()
            learned = self._learn(new, known, before)
            known.update(learned)
            found = [learned[p] if ids is None else ids for p, ids in zip(pieces, found, strict=True)]
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian integers of ``self.dtype``."""
        text = text or ""
        if self.line_ends_are_spaces:
            text = text.replace("\n", " ")
        if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " or self.UNUSUAL.search(text):
            pieces = self.slow_pieces(text)
        else:
            pieces = text.split(" ")
        return self._look_up(pieces[:1], self.starts, "") + self._look_up(pieces[1:], self.inner, " ")

    @staticmethod
    def slow_pieces(text: str) -> list[str]:
        """Cut at each single space that stands between two characters other than white space."""
        parts = text.split(" ")
        out = [parts[0]]
        for part in parts[1:]:
            # An empty part, or white space beside the cut, is part of a longer run.
            if part and not part[0].isspace() and out[-1] and not out[-1][-1].isspace():
                out.append(part)
            else:
                out[-1] += " " + part
        return out


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker; its pieces serve all later tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` in their order."""
    return df.select([F.col(f"`{c}`") for c in like.columns])


def add_global_start(df: DataFrame, size: str, start: str = "start") -> DataFrame:
    """Turn offsets within a partition into offsets over the whole table.

    ``df`` is a stored table whose rows carry ``part``, the number of the task
    that wrote them, and ``start``, the sum of ``size`` over that task's
    earlier rows. Only one total per task is gathered and broadcast: 16 bytes
    for each input split, about 15 MB at 100 TB.
    """
    totals = df.groupBy("part").agg(F.sum(size).alias("_total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        "part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base")
    )
    return df.join(F.broadcast(bases), "part").withColumn(start, F.col(start) + F.col("_base")).drop("_base")


def column_function(spark: SparkSession, function: Callable, returns: str) -> Callable:
    """A column function that applies ``function`` to each value in Arrow batches."""
    prepare_workers(spark)

    @F.pandas_udf(returns)
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([function(x) for x in values], dtype=object)

    return apply


def joined_words(
    rows: Iterable[tuple], size: int = 1_000_000, split: Callable[[str | None], list[bytes]] = words
) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Rows of ``(doc_id, text)`` in groups of about ``size`` characters, cut into words by ``split``.

    Yields each group's rows, the word hashes of its texts end to end, and
    where each text starts in them, with the total as last entry. Array work
    on a whole group costs little more for short texts than for long ones.
    """

    def joined(group: list[tuple]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        hashes = [word_hashes(split(text)) for _, text in group]
        return group, np.concatenate(hashes), np.cumsum([0, *map(len, hashes)])

    group, held = [], 0
    for row in rows:
        group.append(row)
        held += len(row[1] or "")
        if held >= size:
            yield joined(group)
            group, held = [], 0
    if group:
        yield joined(group)


def word_spans(text: str) -> list[tuple[int, int]]:
    """Where the words of :func:`words` stand in ``text``, in code points."""
    return [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]


BITMAP_BUCKET = 1 << 15  # bits in one value of bitmap_construct_agg


def slot_bitmap(df: DataFrame, slot: str, bits: int) -> bytes:
    """``bits`` / 8 bytes with a bit set for each value of ``slot``, 0 to ``bits`` - 1.

    The size is fixed, whatever the number of rows, so it may be broadcast. Bit
    ``s`` is bit ``s % 8`` of byte ``s // 8``.
    """
    buckets = df.groupBy(F.expr(f"{slot} div {BITMAP_BUCKET}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col(slot) % BITMAP_BUCKET).alias("bitmap")
    )
    out, size = bytearray(bits // 8), BITMAP_BUCKET // 8
    for bucket, bitmap in buckets.toLocalIterator():
        out[bucket * size : (bucket + 1) * size] = bitmap[: bits // 8]
    return bytes(out)


def maybe_named(docs: DataFrame, ids: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    Sorts out most texts before a join shuffles them. Every task gets a bitmap
    of ``bits`` bits, whatever the number of ids; ids that share a bit with one
    in ``ids`` stay, so the join must follow.
    """
    bitmap = slot_bitmap(ids.select(F.pmod("doc_id", F.lit(bits)).alias("slot")), "slot", bits)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def named(doc_ids: pa.Array) -> pa.Array:
        slots = doc_ids.fill_null(0).to_numpy(zero_copy_only=False) % bits
        return pa.array(np.frombuffer(shared.value, np.uint8)[slots >> 3] >> (slots & 7) & 1 == 1)

    return docs.where(named(F.col("doc_id").cast("long")))
