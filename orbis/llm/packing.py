"""Concatenate-and-cut packing: all documents form one stream of token ids,
which is cut into sequences of a fixed length.

A first pass writes each document's ids with its offset within its task. The
sums of the tasks then give every document its offset in the whole stream, and
a second pass cuts each document where a sequence ends. No row moves between
tasks, and only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.llm.text import add_global_start, encoder, map_rows, stored, table, tokenizer_file

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids and its offset among its task's ids, as a stored table."""

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        part, at, enc = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        end = np.array([end_id], enc.dtype).tobytes()
        for doc_id, text in rows:
            ids = enc.encode(text) + end
            n = len(ids) // enc.dtype.itemsize
            yield part, at, doc_id, n, ids
            at += n

    schema = "part int, start bigint, doc_id bigint, doc_tokens bigint, ids binary"
    return stored(map_rows(docs.select("doc_id", "text"), encode, schema), "tokens")


def pack(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Cut the ids of ``docs`` (``doc_id``, ``text``) into sequences of ``length``.

    Returns one boundary record per piece of a document: ``start`` and
    ``length`` within the document's ``doc_tokens`` ids, ``sequence_id`` and
    ``offset`` where it stands, and its ``ids`` as little-endian unsigned
    32-bit integers. A null or empty text is the end id alone; rows with a
    null or repeated ``doc_id`` are packed like any other; an empty table
    gives no pieces. The order of documents is that of the input's partitions.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for at, doc_id, n, data in rows:
            ids = np.frombuffer(data, f"<u{len(data) // n}").astype("<u4")
            done = 0
            while done < n:
                sequence, offset = divmod(at + done, length)
                size = min(n - done, length - offset)
                yield doc_id, done, size, n, sequence, offset, ids[done : done + size].tobytes()
                done += size

    placed = add_global_start(tokenized(docs, tokenizer, end_id), "doc_tokens")
    return map_rows(placed.select("start", "doc_id", "doc_tokens", "ids"), cut, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all stored documents in sequences of 1024, with a checksum of their ids."""
    pieces = pack(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
