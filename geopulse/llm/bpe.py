"""Byte-pair encoding and decoding of whole texts, cut at forced boundaries.

A merge only ever joins neighbours inside one vocabulary token.  Two bytes that
stand side by side in no token can therefore never end up in the same token,
and the text may be cut between them: the fragments are encoded independently
and their ids concatenated.  Fragments are short and repeat all over a corpus,
so each Python worker encodes a fragment once and looks it up afterwards.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geopulse.session import ship_package, table_path

WORD_BPE_FILE = "word_bpe_49k.json"
# Fragments that a worker remembers; the memory is emptied when it is full.  Longer ones seldom repeat.
CACHE_FRAGMENTS = 200_000
CACHE_BYTES = 48
# Fragments that the library encodes at a time; it returns far more than the ids of each.
ENCODED_AT_ONCE = 5_000
# Bytes of text that are cut, looked up and returned at a time.
SLICE_BYTES = 1 << 20

_SPACE, _LETTER, _DIGIT, _SYMBOL, _OTHER = range(5)


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def pairs_inside_tokens(tokenizer) -> np.ndarray:
    """``[a, b]``: whether byte ``a`` is followed by byte ``b`` inside any token."""
    inside = np.zeros((256, 256), dtype=bool)
    alphabet = byte_alphabet()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    for token in tokenizer.get_vocab():
        if token in added:
            codes = list(token.encode())
        else:
            codes = [alphabet[c] for c in token.removesuffix(suffix)]
        inside[codes[:-1], codes[1:]] = True
    return inside


def folded_bytes(tokenizer) -> np.ndarray:
    """What the tokenizer's normalisation makes of each byte; only ASCII characters change."""
    folded = np.arange(256, dtype=np.uint8)
    if tokenizer.normalizer is not None:
        for b in range(128):
            c = tokenizer.normalizer.normalize_str(chr(b))
            folded[b] = ord(c) if len(c) == 1 and ord(c) < 128 else b
    return folded


def forced_cuts(tokenizer) -> np.ndarray:
    """``[a, b]``: whether a text may be cut between bytes ``a`` and ``b``.

    The pair must occur in no token, after the tokenizer's own normalisation.
    Of these certain cuts, those are used that also end a word of the
    tokenizer's split pattern in every context: before white space, and where
    ASCII letters, digits and symbols meet.  Cuts beside an apostrophe are left
    out, as contractions bind it to what follows.
    """
    inside = pairs_inside_tokens(tokenizer)
    kind = np.full(256, _OTHER)
    for b in range(128):
        c = chr(b)
        kind[b] = (_SPACE if c in " \t\n\x0b\f\r" else _LETTER if c.isalpha()
                   else _DIGIT if c.isdigit() else _SYMBOL if c.isprintable() else _OTHER)
    folded = folded_bytes(tokenizer)
    never = ~inside[np.ix_(folded, folded)]
    left, right = kind[:, None], kind[None, :]
    before_space = (right == _SPACE) & (left != _SPACE)
    ascii_text = lambda k: (k == _LETTER) | (k == _DIGIT) | (k == _SYMBOL)
    change = ascii_text(left) & ascii_text(right) & (left != right)
    change[ord("'"), :] = change[:, ord("'")] = False
    return never & (before_space | change)


class FragmentEncoder:
    """Encodes batches of texts with a tokenizer, fragment by fragment."""

    def __init__(self, tokenizer_json: str, cache_fragments: int = CACHE_FRAGMENTS, slice_bytes: int = SLICE_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = forced_cuts(self.tokenizer).ravel()
        self.folded = folded_bytes(self.tokenizer)
        # Added tokens count only as they are spelt, so folding must not produce or hide one.
        added = [np.frombuffer(t.content.encode(), dtype=np.uint8) for t in self.tokenizer.get_added_tokens_decoder().values()]
        changes = self.folded != np.arange(256)
        self.spelt = {self.folded[t].tobytes() for t in added if changes[t].any() or np.isin(t, self.folded[changes]).any()}
        self.cache: dict[bytes, bytes] = {}
        self.limit = cache_fragments
        self.slice_bytes = slice_bytes
        # Without a decoder of its own, the library joins the tokens by one space.
        self.tokens = None
        if self.tokenizer.decoder is None:
            self.tokens = pa.array([self.tokenizer.decode([i], skip_special_tokens=False).encode() + b" "
                                    for i in range(self.tokenizer.get_vocab_size())], pa.large_binary())

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        """The ids of each fragment, from memory where it was seen before."""
        new = [f for f in fragments if f not in self.cache]
        if len(self.cache) + len(new) > self.limit:
            self.cache.clear()
            new = fragments
        found: dict[bytes, bytes] = {}
        for start in range(0, len(new), ENCODED_AT_ONCE):
            part = new[start:start + ENCODED_AT_ONCE]
            for f, e in zip(part, self.tokenizer.encode_batch_fast([str(f, "utf-8") for f in part], add_special_tokens=False)):
                found[f] = np.asarray(e.ids, dtype="<u4").tobytes()
        ids = [found[f] if f in found else self.cache[f] for f in fragments]
        self.cache.update((f, i) for f, i in found.items() if len(f) <= CACHE_BYTES)
        return ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit integers; a null text counts as empty."""
        texts = texts.cast(pa.large_binary())
        for start, length in text_slices(texts, self.slice_bytes):
            yield from self._encode_slice(texts.slice(start, length))

    def _encode_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        bounds = _offsets(texts)
        original = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
        data = self.folded[original]
        bounds = bounds - bounds[0]
        cut = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 1:
            cut[1:-1] = self.cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        cut[bounds] = True
        at = np.flatnonzero(cut)
        self._restore_added(data, original)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                       [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
        keyed = pieces.dictionary_encode()
        ids = pa.array(self._ids_of(keyed.dictionary.to_pylist()), pa.large_binary()).take(keyed.indices)
        ends = _offsets(ids)[np.searchsorted(at, bounds)] // 4
        flat = np.frombuffer(ids.buffers()[2] or b"", dtype="<u4")
        return (flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))

    def _restore_added(self, data: np.ndarray, original: np.ndarray) -> None:
        """Put back the original bytes wherever the folded ones spell an added token."""
        text = data.tobytes() if self.spelt else b""
        for token in self.spelt:
            found = text.find(token)
            while found >= 0:
                data[found:found + len(token)] = original[found:found + len(token)]
                found = text.find(token, found + 1)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text, in UTF-8, that the library's ``decode`` gives with special tokens kept."""
        if self.tokens is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()
        joined = self.tokens.take(pa.array(ids)) if len(ids) else None
        return joined.buffers()[2].to_pybytes()[:_offsets(joined)[-1] - 1] if len(ids) else b""


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, cache_fragments: int = CACHE_FRAGMENTS, slice_bytes: int = SLICE_BYTES) -> FragmentEncoder:
    """The encoder of this Python worker, kept with its fragments from task to task."""
    return FragmentEncoder(tokenizer_json, cache_fragments, slice_bytes)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts that hold about ``slice_bytes`` each, at least one text a run."""
    part = np.cumsum(np.diff(_offsets(texts.cast(pa.large_binary())))) // slice_bytes
    start = 0
    for stop in [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]:
        if stop > start:
            yield start, stop - start
        start = stop


def _offsets(values: pa.Array) -> np.ndarray:
    """Where each value of a large binary array begins in its data, and where the last one ends."""
    at = values.buffers()[1]
    if at is None or not at.size:
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(at, dtype=np.int64)[values.offset:values.offset + len(values) + 1]


def tokenizer_source(spark: SparkSession, folder: str | None, file: str):
    """The tokenizer's JSON text as a broadcast variable (a few MB, whatever the corpus)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None,
                      tokenizer_file: str = WORD_BPE_FILE) -> DataFrame:
    """Encode each text and decode the ids again: ``doc_id, ids, decoded``.

    ``ids`` is binary, little-endian unsigned 32-bit integers.  Rows are
    independent: repeated rows and repeated or null ids each give a row, a null
    text counts as empty, an empty text has no ids and decodes to an empty
    text, and other columns of ``docs`` are not read.
    """
    return _encoded(docs, tokenizer_dir, tokenizer_file, "doc_id long, ids binary, decoded string",
                    lambda ids, text: (ids.tobytes(), str(text, "utf-8")))


def encoding_digest(docs: DataFrame, tokenizer_dir: str | None = None,
                    tokenizer_file: str = WORD_BPE_FILE) -> DataFrame:
    """Token count and digests of :func:`encode_and_decode`, without moving ids out of the tasks.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``; rows are treated alike.
    """
    return _encoded(docs, tokenizer_dir, tokenizer_file,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, text: (len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))


def _encoded(docs: DataFrame, folder: str | None, file: str, schema: str, result) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    source = tokenizer_source(spark, folder, file)
    empty = spark.createDataFrame([], schema)
    from pyspark.sql.pandas.types import to_arrow_schema
    out = to_arrow_schema(empty.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(source.value)
        for batch in batches:
            for start, length in text_slices(batch.column("text")):
                part = batch.slice(start, length)  # ids and decoded texts of one slice are held at a time
                rows = [result(ids, encoder.decode(ids)) for ids in encoder.encode(part.column("text"))]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(out)[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *columns], schema=out)
        pa.default_memory_pool().release_unused()  # the worker waits for its next task with little memory

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, schema)


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoded text."""
    return encoding_digest(spark.read.parquet(table_path(root, "documents")))
