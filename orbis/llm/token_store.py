"""Tokenized documents as one id array with Elias-Fano coded boundaries.

A store is a folder of Parquet files in ascending ``doc_id`` order. Each row is
a block: the ids of successive documents as one binary array, and their ends
as an Elias-Fano code, which takes about two bits a document more than the
logarithm of the mean length. Blocks are rows rather than raw files so that
Spark writes them to any storage and commits only whole task outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.llm.text import add_global_start, encoder, map_rows, table, tokenizer_file
from orbis.session import new_run_dir

BLOCK_IDS = 1 << 21
SELECT_STEP = 256
BLOCKS = (
    "part int, start bigint, n_ids bigint, doc_ids array<bigint>, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing list of integers from 0.

    ``low`` holds the lowest ``low_bits`` bits of each value, ``high`` the rest
    in unary: bit ``(value >> low_bits) + i`` is set for value ``i``.
    ``samples`` has the place of every 256th set bit, where a selection starts.
    """

    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, b"", b"", b"")
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(places[-1] + 1, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(
            low_bits,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            places[::SELECT_STEP].astype("<u4").tobytes(),
        )

    def __getitem__(self, i: int) -> int:
        """Value ``i``, from the nearest sample on, without decoding the list."""
        place = int(np.frombuffer(self.samples, "<u4")[i // SELECT_STEP])
        left = i % SELECT_STEP
        byte = place // 8
        word = self.high[byte] >> place % 8 << place % 8
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        upper = byte * 8 + (word & -word).bit_length() - 1 - i
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return upper << self.low_bits | chunk >> first % 8 & (1 << self.low_bits) - 1

    def decode(self, n: int) -> np.ndarray:
        """All ``n`` values."""
        upper = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=n * self.low_bits, bitorder="little")
        low = bits.reshape(n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (upper - np.arange(n)) << self.low_bits | low


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``path`` in id order.

    ``end_id`` closes each document; a null or empty text is that id alone.
    Rows with a null id come first, and rows that repeat an id stand side by side.
    """

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        part, start, enc = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        end = np.array([end_id], enc.dtype).tobytes()
        doc_ids, held, ends, n = [], [], [], 0

        def block() -> tuple:
            code = EliasFano.encode(np.array(ends))
            return part, start, n, doc_ids, b"".join(held), code.low_bits, code.low, code.high, code.samples

        for doc_id, text in rows:
            ids = enc.encode(text) + end
            doc_ids.append(doc_id)
            held.append(ids)
            n += len(ids) // enc.dtype.itemsize
            ends.append(n)
            if n >= block_ids:
                yield block()
                start += n
                doc_ids, held, ends, n = [], [], [], 0
        if doc_ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = map_rows(ordered, blocks, BLOCKS, out_batch=4)
    written.write.option("compression", "zstd").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""

    def documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for start, n, doc_ids, data, *code in rows:
            ids = np.frombuffer(data, f"<u{len(data) // n}")
            ends = EliasFano(*code).decode(len(doc_ids)).tolist()
            for doc_id, first, last in zip(doc_ids, [0, *ends], ends, strict=False):
                yield doc_id, start + first, last - first, ids[first:last].astype("<u4").tobytes()

    blocks = add_global_start(spark.read.parquet(path), "n_ids")
    columns = ("start", "n_ids", "doc_ids", "ids", "low_bits", "low", "high", "samples")
    return map_rows(
        blocks.select(*columns), documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary", batch=1
    )


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a new store and return each one's place and checksum from it."""
    path = new_run_dir(spark, "token-store")
    write_store(table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizer))
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
