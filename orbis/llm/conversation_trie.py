"""The prefix trie of all conversations: which openings they share, and what sharing saves.

Turns become numbers through a dictionary, and the conversations are dealt out
in the order of their number sequences, so that a task holds a range of the
trie. It builds its part as ternary search trees, each over a block of bounded
size, and settles every node there but those on the block's first and last
path: only these can go on in a neighbouring block. Rounds of merging bring the
open nodes of successive blocks together until all are settled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b, sha256

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbis.llm.text import map_rows, stored

NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
# Open nodes also have a place in the order of the trie, keys for themselves and
# their parent, the length of their last text and the conversations that end there.
SHARD_NODES = NODES + ", part int, shard bigint, place bigint, node binary, parent binary, n_chars bigint, ends string"
OPEN_NODES = (
    "run bigint, place bigint, node binary, parent binary, conv_id bigint, depth bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, n_chars bigint, settled boolean"
)
FAN_IN = 256  # tasks or runs whose open nodes are merged together
NOBODY = sha256(b"").hexdigest()


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, each span's middle before its halves, so that search trees come out balanced."""
    spans = [(0, n)]
    for first, end in spans:
        if first < end:
            middle = (first + end) // 2
            yield middle
            spans += (first, middle), (middle + 1, end)


class TernaryTree:
    """A trie of number sequences; the children of a node form a binary search tree.

    Nodes are rows of parallel lists. Node 0 is the root, and 0 also stands for
    no node in ``below``, ``low`` and ``high``.
    """

    def __init__(self) -> None:
        self.number, self.n_chars, self.depth, self.parent = [0], [0], [0], [0]
        self.below, self.low, self.high = [0], [0], [0]
        self.members: list[Sequence[int]] = [()]

    def _add(self, number: int, n_chars: int, parent: int) -> int:
        for column, value in (
            (self.number, number), (self.n_chars, n_chars), (self.depth, self.depth[parent] + 1), (self.parent, parent),
            (self.below, 0), (self.low, 0), (self.high, 0), (self.members, ()),
        ):
            column.append(value)
        return len(self.number) - 1

    def insert(self, numbers: Sequence[int], n_chars: Sequence[int], members: Sequence[int]) -> None:
        """Add a sequence, which ``members`` have in common; each sequence is added once."""
        node = 0
        for number, size in zip(numbers, n_chars, strict=True):
            side, at = self.below, node
            while side[at] and self.number[side[at]] != number:
                at = side[at]
                side = self.low if number < self.number[at] else self.high
            node = side[at] = side[at] or self._add(number, size, node)
        self.members[node] = members

    def path(self, numbers: Sequence[int]) -> list[int]:
        """The nodes of an added sequence, from the root on."""
        nodes = [0]
        for number in numbers:
            at = self.below[nodes[-1]]
            while self.number[at] != number:
                at = self.low[at] if number < self.number[at] else self.high[at]
            nodes.append(at)
        return nodes


def joined(conv_ids: Sequence[int]) -> str:
    return ",".join(map(str, conv_ids))


def block_nodes(part: int, shard: int, block: list[tuple]) -> Iterator[tuple]:
    """The nodes of a sorted block of ``(numbers, lengths, conv_id)``, settled or open."""
    firsts = [i for i, row in enumerate(block) if not i or row[0] != block[i - 1][0]]
    ends = [*firsts[1:], len(block)]
    tree = TernaryTree()
    for i in medians(len(firsts)):
        numbers, n_chars, _ = block[firsts[i]]
        tree.insert(numbers, n_chars, [row[2] for row in block[firsts[i] : ends[i]]])

    keys: dict[int, bytes] = {}
    for numbers in (block[0][0], block[-1][0]):
        for node in tree.path(numbers):
            if node not in keys:
                above = keys[tree.parent[node]] if node else b""
                keys[node] = blake2b(above + b"%d" % tree.number[node], digest_size=16).digest()
    places = {node: place for place, node in enumerate(keys)}

    size = len(tree.number)
    first: list[int | None] = [None] * size
    n_convs, n_children, n_leaves, saved = [0] * size, [0] * size, [0] * size, [0] * size
    # Nodes stand after their parents in the lists, so this walk meets all children first.
    for node in range(size - 1, -1, -1):
        up, members = tree.parent[node], tree.members[node]
        n_convs[node] += len(members)
        if members and (first[node] is None or members[0] < first[node]):
            first[node] = members[0]
        if node not in keys:
            n_leaves[node] = n_leaves[node] or 1
            saved[node] += (n_convs[node] - 1) * tree.n_chars[node]
            n_children[up] += 1
            n_leaves[up] += n_leaves[node]
            saved[up] += saved[node]
        if node:
            n_convs[up] += n_convs[node]
            if first[up] is None or first[node] < first[up]:
                first[up] = first[node]
    for node in range(size):
        up, members = tree.parent[node], tree.members[node]
        is_open, waits = node in keys, node and up in keys
        yield (
            first[node], tree.depth[node], None if waits or not node else first[up], n_convs[node], n_children[node],
            n_leaves[node], saved[node], None if is_open else sha256(joined(members).encode()).hexdigest(),
            part, shard, places.get(node), keys.get(node), keys[up] if waits else None, tree.n_chars[node],
            joined(members) if is_open and members else None,
        )


def merge_open(rows: Iterator[tuple], last_round: bool) -> Iterator[tuple]:
    """Merge the open nodes of each run, which come in the order of the trie.

    A path from the root is kept. A row that leaves it settles the nodes that it
    leaves, and they add their sums to their parents. Nodes met before anything
    was left may go on in the run before, and those on the path at the end in
    the run after, so they stay open unless this is the last round.
    """
    run, path, place, first_path = None, [], 0, True

    def leave(depth: int, at_end: bool) -> Iterator[tuple]:
        while len(path) > depth:
            at, may_go_on, node, parent, conv_id, level, n_convs, n_children, n_leaves, saved, n_chars = path.pop()
            settled = last_round or not (at_end or may_go_on)
            if settled:
                n_leaves = n_leaves if n_children else 1
                saved += (n_convs - 1) * n_chars
                if path:
                    up = path[-1]
                    up[7] += 1
                    up[8] += n_leaves
                    up[9] += saved
            yield run, at, node, parent, conv_id, level, n_convs, n_children, n_leaves, saved, n_chars, settled

    for row_run, node, parent, conv_id, depth, n_convs, n_children, n_leaves, saved, n_chars in rows:
        if row_run != run:
            yield from leave(0, True)
            run, place, first_path = row_run, 0, True
        if len(path) > depth and path[depth][2] == node:
            known = path[depth]
            known[4] = min(known[4], conv_id)
            for i, value in zip((6, 7, 8, 9), (n_convs, n_children, n_leaves, saved), strict=True):
                known[i] += value
            continue
        if len(path) > depth:
            yield from leave(depth, False)
            first_path = False
        path.append([place, first_path, node, parent, conv_id, depth, n_convs, n_children, n_leaves, saved, n_chars])
        place += 1
    yield from leave(0, True)


def joined_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """SHA-256 of each node's successive lists, joined by commas."""
    node, digest = None, sha256()
    for row_node, ends in rows:
        if row_node != node:
            if node is not None:
                yield node, digest.hexdigest()
            node, digest = row_node, sha256(ends.encode())
        else:
            digest.update(b"," + ends.encode())
    if node is not None:
        yield node, digest.hexdigest()


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``numbers`` (dictionary numbers of the turns), ``n_chars`` and ``conv_id`` per conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    keyed = stored(
        turns.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), "turn", content.alias("content"), F.length(text).cast("long").alias("n_chars")
        ),
        "turn-contents",
    )
    dictionary = stored(
        keyed.select("content").distinct().withColumn("number", F.monotonically_increasing_id()), "turn-dictionary"
    )
    numbered = keyed.join(dictionary, "content").select(
        "conv_id", F.struct("turn", "content", "number", "n_chars").alias("entry")
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        numbered = numbered.unionByName(ids, allowMissingColumns=True)
    entries = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return entries.select(F.col("entries.number").alias("numbers"), F.col("entries.n_chars").alias("n_chars"), "conv_id")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 200_000) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns stand in the order of their number, null first; those that
    share one are ordered by a digest of their content, and repeated rows are
    repeated turns. A null role or text equals an empty one. Rows without a
    ``conv_id`` belong to no conversation. ``conversations`` may name further
    ``conv_id`` values, which have no turns. Without any conversation there is
    no row.

    A node is an opening of ``depth`` turns, from the empty one. ``conv_id`` is
    the smallest of the ``n_convs`` conversations that start with it, and
    ``parent_conv_id`` that of the opening one turn shorter. ``n_leaves`` counts
    the openings in its subtree that nothing follows. ``saved_tokens`` sums, over
    its subtree, the characters that need not be kept again when the last turn
    of an opening is kept once. ``ends_sha256`` is the digest of the
    conversations that end there, as ascending numbers joined by commas.

    A task holds ``block_turns`` turns at a time, or one conversation's numbers
    if that has more.
    """

    def shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        part = TaskContext.get().partitionId()
        shard, block, size = part << 32, [], 0
        for row in rows:
            block.append(row)
            size += len(row[0]) + 1
            if size >= block_turns:
                yield from block_nodes(part, shard, block)
                shard, block, size = shard + 1, [], 0
        if block:
            yield from block_nodes(part, shard, block)

    ordered = turn_sequences(turns, conversations).repartitionByRange("numbers", "conv_id")
    nodes = stored(map_rows(ordered.sortWithinPartitions("numbers", "conv_id"), shards, SHARD_NODES), "trie-shards")
    columns = [c.split()[0] for c in NODES.split(", ")]

    opened = nodes.where("node is not null")
    border = settle_open(opened)
    lists = opened.where("ends is not null").select("node", "shard", "ends")
    lists = lists.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
    border = border.join(map_rows(lists, joined_digests, "node binary, ends_sha256 string"), "node", "left")
    border = stored(border.fillna(NOBODY, ["ends_sha256"]), "trie-border")

    above = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # An open node may have very many children, so they look it up by task, too.
    parts = opened.select("part", F.col("node").alias("parent")).distinct().join(above, "parent")
    waiting = nodes.where("node is null and parent is not null").drop("parent_conv_id").join(parts, ["part", "parent"])
    return (
        nodes.where("node is null and parent is null").select(columns)
        .unionByName(waiting.select(columns))
        .unionByName(border.join(above, "parent", "left").select(columns))
    )


def settle_open(opened: DataFrame) -> DataFrame:
    """Merge the open nodes of all blocks, in as many rounds as the logarithm of the number of tasks."""
    fields = ["node", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_chars"]
    runs = opened.agg(F.max("part")).first()[0] or 0
    left, settled = opened.withColumn("run", F.col("part").cast("long")), []
    while True:
        runs //= FAN_IN
        last_round = runs == 0
        left = left.withColumn("run", F.floor(F.col("run") / FAN_IN))
        dealt = left.repartition("run").sortWithinPartitions("run", "shard", "place").select("run", *fields)
        merged = stored(
            map_rows(dealt, lambda rows, last_round=last_round: merge_open(rows, last_round), OPEN_NODES), "trie-merged"
        )
        settled.append(merged.where("settled"))
        if last_round:
            break
        left = merged.where("not settled").withColumn("shard", F.col("run"))
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found
