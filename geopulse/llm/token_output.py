"""Token ids on disk: patched frame-of-reference blocks.

A corpus becomes one stream of ids in ascending ``doc_id`` order, each document
closed by an end id.  The stream is stored in segments; a segment is a binary
image of whole documents:

========  ==============================================================
bytes     content
========  ==============================================================
16        magic ``PFOR``, ids per block, number of ids (64 bit)
4 x B     index: where each of the B blocks begins, from the image's start
B blocks  header (minimum, bit width, number of exceptions), the packed
          ids, the exceptions' positions, the exceptions' high bits
========  ==============================================================

Each block subtracts its minimum and packs the differences at the width that a
chosen percentile of them fits in.  The few larger ones keep their low bits
there and put the rest in the exception list.  The index lets a reader unpack
only the blocks that hold the ids it wants.  All integers are little-endian.

Segments are rows of a Parquet table, so that Spark commits them atomically and
a lost executor's work is simply repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.bpe import shared_encoder, tokenizer_source
from geopulse.session import run_dir, ship_package, table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 1024
# Share of a block's ids that fit its width; the others become exceptions.
PERCENTILE = 0.95
# A segment is closed after the document that reaches this many ids.
SEGMENT_IDS = 1 << 20
# Fragments that a worker remembers: a vocabulary that tells capitals apart has many frequent ones.
CACHE_FRAGMENTS = 1_000_000
# Bytes of text that are encoded at a time; only their ids are held.
SLICE_BYTES = 4 << 20

_HEAD = np.dtype([("magic", "S4"), ("block", "<u4"), ("n", "<u8")])
_BLOCK_HEAD = np.dtype([("base", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value; 32 neighbours fill ``width`` words."""
    groups = values.reshape(-1, 32)
    words = np.zeros((len(groups), width), dtype=np.uint32)
    low = groups & np.uint32((1 << width) - 1)
    for k in range(32 if width else 0):
        word, shift = divmod(k * width, 32)
        words[:, word] |= low[:, k] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= low[:, k] >> np.uint32(32 - shift)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The values that :func:`_pack` packed, for rows of ``width`` words."""
    out = np.zeros((len(words), 32), dtype=np.uint32)
    mask = np.uint32((1 << width) - 1)
    for k in range(32 if width else 0):
        word, shift = divmod(k * width, 32)
        out[:, k] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            out[:, k] |= words[:, word + 1] << np.uint32(32 - shift)
        out[:, k] &= mask
    return out


def encode_segment(ids: np.ndarray, block: int = BLOCK, percentile: float = PERCENTILE) -> bytes:
    """The binary image of a run of unsigned 32-bit ids; ``block`` is a multiple of 32."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    n_blocks = -(-len(ids) // block)
    head = np.array([(b"PFOR", block, len(ids))], dtype=_HEAD).tobytes()
    if not n_blocks:
        return head
    padded = np.concatenate([ids, np.full(n_blocks * block - len(ids), ids[-1], dtype=np.uint32)]).reshape(-1, block)
    base = padded.min(axis=1)
    rest = padded - base[:, None]
    chosen = np.partition(rest, int(percentile * (block - 1)), axis=1)[:, int(percentile * (block - 1))]
    widths = np.ceil(np.log2(chosen.astype(np.float64) + 1)).astype(int)
    high = rest >> np.minimum(widths, 31).astype(np.uint32)[:, None]
    high[widths == 32] = 0
    packed: list[bytes] = [b""] * n_blocks
    for width in np.unique(widths):
        of = np.flatnonzero(widths == width)
        words = _pack(rest[of], int(width)).reshape(len(of), -1)
        for b, row in zip(of.tolist(), words):
            packed[b] = row.tobytes()
    row, position = np.nonzero(high)
    first = np.searchsorted(row, np.arange(n_blocks + 1))
    heads = np.zeros(n_blocks, dtype=_BLOCK_HEAD)
    heads["base"], heads["width"], heads["exceptions"] = base, widths, np.diff(first)
    position, extra = position.astype("<u2"), high[row, position].astype("<u4")
    blocks = [heads[b].tobytes() + packed[b] + position[i:j].tobytes() + extra[i:j].tobytes()
              for b, (i, j) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()))]
    starts = len(head) + 4 * n_blocks + np.cumsum([0, *map(len, blocks[:-1])])
    return b"".join([head, starts.astype("<u4").tobytes(), *blocks])


def decode_segment(image: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only their blocks are read."""
    head = np.frombuffer(image, dtype=_HEAD, count=1)[0]
    n, block = int(head["n"]), int(head["block"])
    start, stop = min(start, n), n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, dtype=np.uint32)
    first, last = start // block, -(-stop // block)
    starts = np.frombuffer(image, dtype="<u4", count=-(-n // block), offset=_HEAD.itemsize)[first:last].tolist()
    heads = np.array([np.frombuffer(image, dtype=_BLOCK_HEAD, count=1, offset=s)[0] for s in starts])
    out = np.empty((len(starts), block), dtype=np.uint32)
    for width in np.unique(heads["width"]).tolist():
        of = np.flatnonzero(heads["width"] == width)
        words = np.stack([np.frombuffer(image, dtype="<u4", count=width * block // 32,
                                        offset=starts[b] + _BLOCK_HEAD.itemsize) for b in of])
        out[of] = _unpack(words.reshape(-1, width) if width else np.zeros((len(of) * block // 32, 0), np.uint32),
                          width).reshape(len(of), block)
    for b in np.flatnonzero(heads["exceptions"]).tolist():
        width, n_extra = int(heads["width"][b]), int(heads["exceptions"][b])
        at = starts[b] + _BLOCK_HEAD.itemsize + width * block // 8
        position = np.frombuffer(image, dtype="<u2", count=n_extra, offset=at)
        extra = np.frombuffer(image, dtype="<u4", count=n_extra, offset=at + 2 * n_extra)
        out[b, position] |= extra << np.uint32(width)
    out += heads["base"][:, None]
    return out.reshape(-1)[start - first * block:stop - first * block]


_SEGMENT = "part int, segment int, first_id long, n_ids long, doc_ids array<long>, n_tokens array<long>, ids binary"


def write_tokens(docs: DataFrame, path: str, tokenizer_dir: str | None = None,
                 tokenizer_file: str = BYTE_BPE_FILE, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending ``doc_id`` order.

    A null text counts as empty and gives the end id alone.  Null ids come
    first; rows that share an id lie side by side, ordered by a hash of their
    text.  An empty table gives a table without segments.  Only ``doc_id`` and
    ``text`` are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = tokenizer_source(spark, tokenizer_dir, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = shared_encoder(source.value, CACHE_FRAGMENTS, SLICE_BYTES)
        part, segment, written = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        size, end = 0, np.array([end_id], dtype=np.uint32)

        def close() -> pa.RecordBatch:
            rows = {"part": [part], "segment": [segment], "first_id": [written], "n_ids": [size],
                    "doc_ids": [doc_ids], "n_tokens": [[len(x) + 1 for x in held]],
                    "ids": [encode_segment(np.concatenate([y for x in held for y in (x, end)]))]}
            return pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("ids", pa.binary())]))

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids) + 1
                if size >= SEGMENT_IDS:
                    yield close()
                    written, segment, size, doc_ids, held = written + size, segment + 1, 0, [], []
        if held:
            yield close()

    order = ["doc_id", F.xxhash64("text")]
    (docs.select(docs["doc_id"].cast("long"), docs["text"])
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, _SEGMENT).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a written token table: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the
    document's ids, end id included, as little-endian 32-bit integers.
    """
    ship_package(spark)
    segments = spark.read.schema(_SEGMENT).parquet(path)
    # One number for each written partition, however many documents they hold.
    sizes = {r["part"]: r["n"] for r in segments.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = decode_segment(row["ids"]).astype("<u4", copy=False)
                ends = np.cumsum([0, *row["n_tokens"]])
                first = before[row["part"]] + row["first_id"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(first + ends[:-1]), pa.array(row["n_tokens"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents, read them back and report where each document lies."""
    path = f"{run_dir(spark, 'token-table')}/ids"
    write_tokens(spark.read.parquet(table_path(root, "documents")), path)
    return read_tokens(spark, path)
