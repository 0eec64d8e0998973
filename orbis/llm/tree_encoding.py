"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is halved until its parts are short. The parts are encoded in
parallel and joined pairwise: around each join a window of the text is encoded
again, and grows until its ends agree with the tokens on both sides. Parts of a
text beyond ``PART_CHARS`` are spread over tasks, so that one very long
document does not hold up a job.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.llm.text import column_function, encoder, map_rows, stored, table, tokenizer_file

LEAF_CHARS = 2048
PART_CHARS = 1 << 18
NEAR = 64  # tokens on each side of a join that are encoded again at once


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes.

    Printable characters stand for their own code; the other bytes follow in
    order from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TreeEncoder:
    """Encodes as the ``tokenizers`` library does with the file at ``path``, without truncation and padding.

    The file must hold a byte-level BPE vocabulary whose added tokens, if any,
    match literally. ``leaf_chars`` is the length up to which a text is encoded
    at once; it changes no result.
    """

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.leaves = encoder(path)
        self.leaf_chars = leaf_chars
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = set(added)
        self.added_text = re.compile("|".join(map(re.escape, added.values())) or r"(?!)")
        self.longest_added = max(map(len, added.values()), default=0)
        size = self.tokenizer.get_vocab_size()
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        alphabet = byte_alphabet()
        self.bytes = [
            name.encode() if i in added else bytes(map(alphabet.__getitem__, name)) for i, name in enumerate(self.names)
        ]
        # A space with another character behind it in one token always begins a word, whatever stands before.
        second = [b[1:].decode("utf-8", "ignore")[:1] if b[:1] == b" " else "" for b in self.bytes]
        self.begins = np.array([c != "" and not c.isspace() for c in second])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.leaves.encode(text), self.leaves.dtype)

    def cut(self, text: str, at: int) -> int:
        """``at``, or the end of the added token whose text stands across it."""
        first = max(0, at - self.longest_added + 1)
        for found in self.added_text.finditer(text, first, at + self.longest_added):
            if found.start() < at < found.end():
                return found.end()
        return at

    def parts(self, text: str, size: int) -> list[str]:
        """``text`` in parts of about ``size`` characters, by repeated halving."""
        done, waiting = [], [text]
        while waiting:
            part = waiting.pop()
            middle = self.cut(part, len(part) // 2)
            if len(part) <= size or middle == len(part):
                done.append(part)
            else:
                waiting += part[middle:], part[:middle]
        return done

    def encode_long(self, text: str) -> np.ndarray:
        """The token ids of ``text``."""
        return self.concatenate([self.encode(part) for part in self.parts(text, self.leaf_chars)])

    def concatenate(self, parts: list[np.ndarray]) -> np.ndarray:
        """Join the ids of successive parts of a text, neighbours first."""
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of the text of ``left`` followed by that of ``right``.

        The window reaches from the last word of ``left`` that begins with a
        space to the first such word of ``right``. Both sides agree there, as
        such a word begins in the same place in any text.
        """
        if not len(left) or not len(right) or left[-1] in self.added or right[0] in self.added:
            return np.concatenate([left, right])
        near_left, near_right = self.begins[left[-NEAR:]], self.begins[right[:NEAR]]
        if near_left.any() and near_right.any():
            i, j = len(left) - 1 - int(near_left[::-1].argmax()), int(near_right.argmax())
            window = self.encode(self.decode(np.concatenate([left[i:], right[:j]])))
            return np.concatenate([left[:i], window, right[j:]])
        return self._join_unsplit(left, right)

    def _join_unsplit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Join where no word begins with a space nearby.

        The text between the nearest such words is split again, which gives the
        word that the cut went through.
        """
        places = np.flatnonzero(self.begins[left])
        i = int(places[-1]) if len(places) else 0
        places = np.flatnonzero(self.begins[right])
        j = int(places[0]) if len(places) else len(right)
        before, after = self.decode(left[i:]), self.decode(right[:j])
        if self.added_text.search(before + after):
            return np.concatenate([left[:i], self.encode(before + after), right[j:]])
        for _, (first, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(before + after):
            if end > len(before):
                break
        a = self._token_at(left[i:], len(before[:first].encode()))
        b = self._token_at(right[:j], len(after[: end - len(before)].encode()))
        if first == len(before) or a is None or b is None or not self._same_words(before, first):
            return np.concatenate([left[:i], self.encode(before + after), right[j:]])
        return self._join_word(left, right, i + a, b)

    def _same_words(self, before: str, first: int) -> bool:
        """Whether ``before`` alone also has a word that begins at ``first`` and reaches its end."""
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(before)[-1][1][0] == first

    def _token_at(self, ids: np.ndarray, at: int) -> int | None:
        """The number of tokens that make up the first ``at`` bytes, if any number does."""
        ends = np.cumsum([0, *(len(self.bytes[t]) for t in ids.tolist())])
        found = int(np.searchsorted(ends, at))
        return found if found < len(ends) and ends[found] == at else None

    def _join_word(self, left: np.ndarray, right: np.ndarray, first: int, end: int) -> np.ndarray:
        """Join within a word, from ``first`` in ``left`` to ``end`` in ``right``.

        Tokens are right if each two neighbours are what their joined text
        gives. That holds within the window, and at its ends once its first and
        last token are those of the sides, or the word ends there.
        """
        size = 4
        while True:
            i, j = max(first, len(left) - size), min(end, size)
            names = "".join(self.names[t] for t in (*left[i:].tolist(), *right[:j].tolist()))
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(names)], left.dtype)
            if (i == first or ids[0] == left[i]) and (j == end or ids[-1] == right[j - 1]):
                return np.concatenate([left[:i], ids, right[j:]])
            size *= 2


@lru_cache(4)
def tree_encoder(path: str) -> TreeEncoder:
    """The encoder of this Python worker."""
    return TreeEncoder(path)


def encode(docs: DataFrame, tokenizer: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (array of int) of each text in ``docs``.

    A null or empty text has no tokens; rows with a null or repeated ``doc_id``
    are encoded like any other; other columns are ignored. Texts of more than
    ``part_chars`` characters are cut into parts that other tasks encode, and
    joined again in one task per document. Special tokens in a text become their ids.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = tree_encoder(tokenizer).encode_long(text)
            yield doc_id, len(ids), ids

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        task, enc = TaskContext.get().partitionId(), tree_encoder(tokenizer)
        for n, (doc_id, text) in enumerate(rows):
            for part, piece in enumerate(enc.parts(text, part_chars)):
                yield task << 32 | n, doc_id, part, piece

    def encode_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, doc_id, part, text in rows:
            yield row, doc_id, part, tree_encoder(tokenizer).encode_long(text)

    def join_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        def finish() -> tuple:
            ids = tree_encoder(tokenizer).concatenate(parts)
            return doc_id, len(ids), ids

        row, doc_id, parts = None, None, []
        for next_row, next_id, ids in rows:
            if parts and next_row != row:
                yield finish()
                parts = []
            row, doc_id = next_row, next_id
            parts.append(np.array(ids, np.int32))
        if parts:
            yield finish()

    encoded = "doc_id bigint, n_tokens bigint, ids array<int>"
    is_long = F.length("text") > part_chars
    pieces = map_rows(texts.where(is_long), cut, "row bigint, doc_id bigint, part int, text string", batch=1, out_batch=8)
    # Stored, so that a task that runs again finds the same parts under the same numbers.
    spread = stored(pieces, "text-parts").repartition("row", "part")
    tokens = map_rows(spread, encode_parts, "row bigint, doc_id bigint, part int, ids array<int>", batch=1, out_batch=1)
    dealt = tokens.repartition("row").sortWithinPartitions("row", "part").select("row", "doc_id", "ids")
    return map_rows(texts.where(~is_long), whole, encoded, batch=64, out_batch=64).unionByName(
        map_rows(dealt, join_parts, encoded, batch=1, out_batch=1)
    )


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, decoded from ``ids`` with special tokens in place.

    Bytes that are not UTF-8 become the replacement character; null ids give an empty text.
    """

    def text(ids: np.ndarray | None) -> str:
        return tree_encoder(tokenizer).decode(ids) if ids is not None else ""

    return encoded.withColumn("text", column_function(encoded.sparkSession, text, "string")("ids"))


def round_trips(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every stored document's token ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer)
    ids_sha256 = F.sha2(F.array_join("ids", ",").cast("binary"), 256)
    return decode(encode(table(spark, tables_dir, "documents"), path), path).select(
        "doc_id", "n_tokens", ids_sha256.alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
