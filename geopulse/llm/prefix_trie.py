"""The prefix trie of a set of conversations: which openings they share and what sharing saves.

A node stands for one distinct sequence of first turns.  Conversations become
rows of 128-bit turn ids.  Spark deals them to shards by range of these rows, so
equal openings lie side by side, also those that are shared by very many
conversations.  A task puts its shard in order with numpy, finds where each
node starts at every depth, and sums over the nodes' rows.

All measures are sums over rows that compare a conversation with the one before
it.  So nodes that reach beyond a shard are recombined by adding their parts,
plus a correction for each pair of rows that meet at a border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import materialise, words_of
from geopulse.operators.joins import bounded_broadcast
from geopulse.session import ship_package

# Turns that one shard holds, on average.
SHARD_TURNS = 1_000_000
# Turns of a conversation that are laid out side by side at a time; longer ones take several steps.
COLUMNS = 8
# Ids of conversations that one row passes on to be hashed.
PIECE_IDS = 500
_ID_BYTES = 16

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends string")
# A shard returns its own nodes, its parts of nodes that may reach further (with a key), and its first and last row.
_SHARD = f"kind string, key binary, parent_key binary, {_NODE}, path binary, words array<long>, last_path binary"
_MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: the joined turn ids of each conversation and the words of each turn."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    each = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"),
                        F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("id"),
                        F.size(words_of(text)).cast("long").alias("words")).where("conv_id is not null")
    paths = (each.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "id", "words"))).alias("t"))
             .select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.words").alias("words")))
    if conv_ids is None:
        return paths
    every = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return every.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("words", F.expr("array()")).alias("words"))


class _Rows:
    """Conversations of a shard as flat arrays; ``columns`` lays some of their turns out as a padded matrix."""

    def __init__(self, table: pa.Table):
        path = table.column("path").cast(pa.large_binary()).combine_chunks()
        offsets = np.frombuffer(path.buffers()[1], dtype=np.int64)[path.offset:path.offset + len(path) + 1]
        data = np.frombuffer(path.buffers()[2] or b"", dtype=">u8")[offsets[0] // 8:offsets[-1] // 8]
        self.ids = np.concatenate([data.astype(np.uint64), np.zeros(2, np.uint64)]).reshape(-1, 2)
        self.first = (offsets[:-1] - offsets[0]) // _ID_BYTES
        self.length = np.diff(offsets) // _ID_BYTES
        self.conv = table.column("conv_id").to_numpy()
        self.words = np.concatenate([table.column("words").combine_chunks().flatten().to_numpy(zero_copy_only=False), [0]]).astype(np.int64)

    def columns(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Turn ids ``start`` to ``start + COLUMNS`` of some rows; zero beyond a row's end."""
        width = min(COLUMNS, int(self.length[rows].max(initial=0)) - start)
        depth = start + np.arange(max(width, 0))
        inside = depth[None, :] < self.length[rows][:, None]
        return self.ids[np.where(inside, self.first[rows][:, None] + depth, len(self.ids) - 1)]

    def path(self, row: int) -> bytes:
        return self.ids[self.first[row]:self.first[row] + self.length[row]].astype(">u8").tobytes()

    def sort(self) -> None:
        """Order rows by their turn ids, a shorter row before its extensions, then by conversation."""
        n = len(self.conv)
        below = np.empty(n, dtype=np.int64)
        below[np.argsort(self.conv, kind="stable")] = np.arange(n)
        deepest = max(0, int(self.length.max(initial=0)) - 1) // COLUMNS
        for step in range(deepest, -1, -1):  # the last turns decide least
            alive = np.flatnonzero(self.length > step * COLUMNS) if step else np.arange(n)
            matrix = self.columns(alive, step * COLUMNS)
            keys = [matrix[:, c, half] for c in range(matrix.shape[1]) for half in (0, 1)]
            order = alive[np.lexsort([below[alive], *reversed(keys)])]
            below[order] = n + np.arange(len(order)) if step else np.arange(n)
        order = np.argsort(below)
        self.first, self.length, self.conv = self.first[order], self.length[order], self.conv[order]

    def shared_turns(self) -> np.ndarray:
        """How many first turns each row shares with the row before it; -1 for the first row."""
        n = len(self.conv)
        shared = np.zeros(n, dtype=np.int64)
        changed_before = np.zeros(n, dtype=bool)
        for start in range(0, int(self.length.max(initial=0)), COLUMNS):
            alive = np.flatnonzero(self.length > start)
            matrix = self.columns(alive, start)
            changed = np.ones(matrix.shape[:2], dtype=bool)
            changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
            changed[1:, 0] |= np.diff(alive) > 1  # a row that ended earlier lies between
            changed[:, 0] |= changed_before[alive]
            changed = np.logical_or.accumulate(changed, axis=1)
            inside = start + np.arange(matrix.shape[1]) < self.length[alive][:, None]
            shared[alive] += (~changed & inside).sum(axis=1)
            changed_before[alive] = changed[:, -1]
        shared[:1] = -1
        return shared


def _prefix_keys(path: bytes) -> list[bytes]:
    """A 128-bit key for each prefix of ``path``, the empty one first."""
    running, keys = hashlib.blake2b(digest_size=16), []
    for start in range(0, len(path) + 1, _ID_BYTES):
        keys.append(running.copy().digest())
        running.update(path[start:start + _ID_BYTES])
    return keys


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _batch(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    """A record batch with the given columns; the others are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                       for f in schema], schema=schema)


def shard_nodes(table: pa.Table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, its parts of nodes that may reach beyond it, and its border rows."""
    rows = _Rows(table)
    rows.sort()
    n, conv, length = len(rows.conv), rows.conv, rows.length
    shared = rows.shared_turns()
    # The last of equal rows is a leaf unless the next row goes on from it.
    leaf = np.ones(n, dtype=np.int64)
    leaf[:-1] = shared[1:] < length[:-1]
    leaves = np.concatenate([[0], np.cumsum(leaf)])
    first_path, last_path = rows.path(0), rows.path(n - 1)
    first_keys, last_keys = _prefix_keys(first_path), _prefix_keys(last_path)
    yield _batch(schema, 1, kind=["border"], conv_id=[conv[0]], path=[first_path], last_path=[last_path],
                 words=[rows.words[rows.first[0]:rows.first[0] + length[0]]])

    def key(depth: int, start: int, count: int) -> bytes | None:
        return first_keys[depth] if start == 0 else last_keys[depth] if start + count == n else None

    saved = np.zeros(n, dtype=np.int64)  # words that a row shares with the one before, from this depth on
    waiting = None
    alive = np.zeros(0, dtype=np.int64)
    for depth in range(int(length.max()), -1, -1):
        if depth % COLUMNS == COLUMNS - 1 or not len(alive):
            alive = np.flatnonzero(length >= depth - depth % COLUMNS)
        members = alive[length[alive] >= depth]
        if depth:
            again = members[shared[members] >= depth]
            saved[again] += rows.words[rows.first[again] + depth - 1]
        new = np.flatnonzero(shared[members] < depth)
        start, count = members[new], np.diff(new, append=len(members))
        node = {"conv_id": np.minimum.reduceat(conv[members], new), "depth": np.full(len(new), depth), "n_convs": count,
                "n_children": np.add.reduceat(((length[members] > depth) & (shared[members] <= depth)).astype(np.int64), new),
                "n_leaves": leaves[start + count] - leaves[start], "saved_tokens": np.add.reduceat(saved[members], new)}
        ended = np.add.reduceat((length[members] == depth).astype(np.int64), new)
        if waiting:
            yield from _with_parents(schema, waiting, start, node["conv_id"], [key(depth, a, c) for a, c in ((start[0], count[0]), (start[-1], count[-1]))])
        waiting = start, count, ended, node, conv, key
    yield from _with_parents(schema, waiting, None, None, [None, None])


def _with_parents(schema: pa.Schema, level: tuple, parent_start, parent_conv, outer: list) -> Iterator[pa.RecordBatch]:
    """The nodes of one depth, now that those above are known; only the outer two of these can reach beyond the shard."""
    start, count, ended, node, conv, key = level
    depth, n = int(node["depth"][0]), len(start)
    parent = np.zeros(n, dtype=np.int64) if parent_start is None else np.searchsorted(parent_start, start, side="right") - 1
    last = -1 if parent_start is None else len(parent_start) - 1
    parent_key = [outer[0] if p == 0 else outer[1] if p == last else None for p in parent.tolist()]
    keys = {i: key(depth, int(start[i]), int(count[i])) for i in {0, n - 1}}
    inner = np.array([i for i in range(n) if keys.get(i) is None], dtype=np.int64)
    if len(inner):
        nothing = hashlib.sha256(b"").hexdigest()
        ends = [hashlib.sha256(_joined(conv[a:a + e]).encode()).hexdigest() if e else nothing
                for a, e in zip(start[inner].tolist(), ended[inner].tolist())]
        yield _batch(schema, len(inner), kind=["node"] * len(inner), parent_key=[parent_key[i] for i in inner.tolist()],
                     parent_conv_id=parent_conv[parent[inner]], ends=ends, **{c: v[inner] for c, v in node.items()})
    for i in (i for i, k in keys.items() if k is not None):
        yield _batch(schema, 1, kind=["part"], key=[keys[i]], parent_key=[parent_key[i]], **{c: v[i:i + 1] for c, v in node.items()})
        for a in range(int(start[i]), int(start[i] + ended[i]), PIECE_IDS):
            piece = conv[a:min(a + PIECE_IDS, int(start[i] + ended[i]))]
            yield _batch(schema, 1, kind=["part"], key=[keys[i]], conv_id=piece[:1], ends=[_joined(piece)])


def _border_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What nodes on both sides of a border counted twice, or did not see they share."""
    for batch in batches:
        for row in batch.to_pylist():
            before, path, words = row["before"], row["path"], row["words"]
            common = 0
            while common < min(len(before), len(path)) and before[common:common + _ID_BYTES] == path[common:common + _ID_BYTES]:
                common += _ID_BYTES
            depth = common // _ID_BYTES
            sums = np.concatenate([[0], np.cumsum(np.array(words[:depth], dtype=np.int64))])
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(_prefix_keys(path[:common]), pa.binary()),
                "n_children": pa.array([-1] * depth + [0], pa.int64()),
                "n_leaves": pa.array([-int(common == len(before))] * (depth + 1), pa.int64()),
                "saved_tokens": pa.array(sums[-1] - np.concatenate([[0], sums[:-1]]), pa.int64())})


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each key, which arrive in order; only the running hash is held."""
    key, running = None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends": pa.array([running.hexdigest()])})

    for batch in batches:
        for k, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if k != key:
                if running:
                    yield closed()
                key, running = k, hashlib.sha256(piece.encode())
            else:
                running.update(b"," + piece.encode())
    if running:
        yield closed()


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """All nodes of the trie of conversations, from the root to whole conversations.

    ``turns`` holds ``conv_id, turn, role, text``; a conversation's turns are
    ordered by ``turn``, null first, and equal numbers in a fixed order.  Turns
    are equal if role and text are; null counts as empty.  ``conv_ids`` may name
    more conversations, which have no turns.  Rows without a ``conv_id`` belong
    to no conversation, repeated rows are turns of their own, and other columns
    are not read.  No conversations give no nodes.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (in the subtree),
    ``saved_tokens`` (words that need not be processed again when each node of
    the subtree is computed once) and ``ends_sha256`` (of the ids, joined by
    commas, of conversations that end here).  A conversation's turn ids and the
    shard around it must fit in one task; texts never meet.
    """
    spark = turns.sparkSession
    ship_package(spark)
    paths = materialise(conversation_paths(turns, conv_ids), "conversation-paths")
    if shards is None:
        total = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_TURNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield from shard_nodes(pa.Table.from_batches(held), out)

    from pyspark.sql.pandas.types import to_arrow_schema
    out = to_arrow_schema(spark.createDataFrame([], _SHARD).schema)
    found = materialise(paths.repartitionByRange(shards, "path", "conv_id").mapInArrow(run, _SHARD), "shard-nodes")

    parts = found.where("kind = 'part'")
    before = F.lag("last_path").over(Window.orderBy("path", "conv_id"))  # one row per shard
    borders = found.where("kind = 'border'").select("path", "words", before.alias("before")).where("before is not null")
    corrections = borders.mapInArrow(_border_corrections, "key binary, n_children long, n_leaves long, saved_tokens long")
    merged = (parts.select("key", "parent_key", "conv_id", "depth", *_MEASURES).unionByName(corrections, allowMissingColumns=True)
              .groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
                                  *[F.sum(c).alias(c) for c in _MEASURES]))
    pieces = parts.where("ends is not null").select("key", "conv_id", "ends")
    ends = pieces.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ends").mapInArrow(_end_hashes, "key binary, ends string")
    outer = materialise(merged.join(ends, "key", "left").withColumn("ends", F.coalesce("ends", F.sha2(F.lit(""), 256))), "outer-nodes")

    names = bounded_broadcast(outer.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("outer_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", *_MEASURES, F.col("ends").alias("ends_sha256")]
    inner = found.where("kind = 'node'")
    below = (inner.where("parent_key is not null").drop("parent_conv_id").select("parent_key", "conv_id", "depth", *_MEASURES, "ends")
             .unionByName(outer.drop("key")).join(names, "parent_key", "left").withColumnRenamed("outer_conv_id", "parent_conv_id"))
    return inner.where("parent_key is null").select(*columns).unionByName(below.select(*columns))
