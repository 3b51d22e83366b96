"""Language identification with Kneser-Ney character models.

Each language gets an interpolated Kneser-Ney model over the letters of its
words.  All models share sorted arrays of n-gram codes with one column of log
probabilities per language.  A text belongs to the language whose model gives
it the lowest cross-entropy per character; if even that is above what texts of
the language reach, the prediction is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.session import ship_package, table_path

# An n-gram of four characters fits a 64-bit code, 16 bits each.
ORDER = 4
# Labelled texts a language's model is fitted on at most, on average, and the longest text among them.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARS = 20_000
# Share of the labelled texts that calibration accepts.
ACCEPTED = 0.999
UNKNOWN = "und"
SLICE_BYTES = 8 << 20
_SPACE = 32
_UNSEEN = np.log2(1e-7)

_PLAIN = np.zeros(256, dtype=bool)  # bytes that may belong to a letter
_PLAIN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLDED = np.where(_PLAIN, np.arange(256), _SPACE).astype(np.uint8)  # the others only separate words
_FOLDED[65:91] += 32
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def _pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts as a dictionary array, and each text's bounds in it."""
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    plain, data = _PLAIN[data], _FOLDED[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = plain[1:] & ~plain[:-1]  # a piece is a word with what follows it
    cut[bounds] = True
    at = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(at, bounds)


def _characters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram codes of every letter and word end, and the word each belongs to.

    A code holds a character in its low 16 bits and its predecessors, back to
    the word's start, above them.
    """
    text = b"\n".join(words).decode("utf-8", "replace").lower() + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    owner = np.cumsum(codes == 10) - (codes == 10)
    codes = np.where(_LETTER[codes], codes & 0xFFFF, _SPACE).astype(np.uint64)
    before = np.concatenate([np.full(1, _SPACE, np.uint64), codes])
    gram, open_ = codes.copy(), np.ones(len(codes), dtype=bool)
    for k in range(1, ORDER):
        previous = before[np.maximum(np.arange(len(codes)) - k + 1, 0)]
        gram |= np.where(open_, previous, 0).astype(np.uint64) << np.uint64(16 * k)
        open_ &= previous != _SPACE
    used = (codes != _SPACE) | (before[:-1] != _SPACE)
    return gram[used], owner[used]


def _last(grams: np.ndarray, k: int) -> np.ndarray:
    """The codes of the last ``k`` characters."""
    return grams if k == ORDER else grams & np.uint64((1 << 16 * k) - 1)


@dataclass
class LanguageModel:
    """Sorted code arrays per order; ``log_p`` and ``log_rest`` have a column for each language."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    log_rest: list[np.ndarray] = field(default_factory=list)
    limits: np.ndarray | None = None  # highest accepted cross-entropy

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """log2 P(last character | up to ``order - 1`` before it) under each language."""
        p = _found(self.grams[0], self.log_p[0], _last(grams, 1), np.full((len(grams), len(self.languages)), _UNSEEN))
        for k in range(2, order + 1):
            gram = _last(grams, k)
            rest = _found(self.contexts[k - 2], self.log_rest[k - 2], gram >> np.uint64(16), np.zeros_like(p))
            p = _found(self.grams[k - 1], self.log_p[k - 1], gram, p + rest)
        return p

    def entropies(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Cross-entropy per character of each text under each language, and the texts' letters and word ends."""
        texts = texts.cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1])
        part, start = np.cumsum(sizes) // SLICE_BYTES, 0
        for stop in [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]:
            words, bounds = _pieces(texts.slice(start, stop - start))
            grams, owner = _characters(words.dictionary.to_pylist())
            p, n = self.log_probabilities(grams), len(words.dictionary)
            sums = np.stack([*(np.bincount(owner, c, n) for c in p.T), np.bincount(owner, minlength=n)], axis=1)
            running = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[words.indices.to_numpy()], axis=0)])
            total = running[bounds[1:]] - running[bounds[:-1]]
            count = np.rint(total[:, -1])
            yield -total[:, :-1] / np.maximum(count, 1)[:, None], count
            start = stop


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """The values of ``wanted`` in a sorted key array, or else the given ones."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], otherwise)


def fit(words: dict[str, dict[bytes, int]]) -> LanguageModel:
    """Interpolated Kneser-Ney models from each language's word counts.

    The highest order uses counts, each lower one the number of different
    characters that an n-gram follows.
    """
    model = LanguageModel(sorted(words))
    counts: list[list[tuple[np.ndarray, np.ndarray]]] = []
    for language in model.languages:
        grams, owner = _characters(list(words[language]))
        n = np.fromiter(words[language].values(), dtype=np.float64)[owner]
        keys, at = np.unique(grams, return_inverse=True)
        orders = [(keys, np.bincount(at, n))]
        for k in range(ORDER - 1, 0, -1):
            keys, followed = np.unique(_last(orders[0][0], k), return_counts=True)
            orders.insert(0, (keys, followed.astype(np.float64)))
        counts.append(orders)
    for k in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([c[k - 1][0] for c in counts]))
        contexts, of = np.unique(keys >> np.uint64(16), return_inverse=True)
        p = np.empty((len(keys), len(counts)))
        rest = np.zeros((len(contexts), len(counts)))
        lower = np.full_like(p, -np.log2(len(keys))) if k == 1 else model.log_probabilities(keys, k - 1)
        for i, orders in enumerate(counts):
            n = _found(orders[k - 1][0], orders[k - 1][1][:, None], keys, np.zeros((len(keys), 1)))[:, 0]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total, kinds = np.bincount(of, n, len(contexts)), np.bincount(of, n > 0, len(contexts))
            share = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            rest[:, i] = np.log2(share)
            p[:, i] = np.log2(np.maximum(n - discount, 0) / np.maximum(total, 1)[of] + share[of] * 2.0 ** lower[:, i])
        model.grams.append(keys)
        model.log_p.append(p)
        if k > 1:
            model.contexts.append(contexts)
            model.log_rest.append(rest)
    return model


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit and calibrate the models on texts with a non-null ``lang``.

    About ``sample_texts`` texts of each language are used, chosen by a hash
    of the text, so what reaches the driver is bounded.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("lang is not null and text is not null").where(F.length("text") <= SAMPLE_CHARS).select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_texts / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(place < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text").cast(pa.large_binary())
                words, _ = _pieces(own)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang.as_py()] * len(words.dictionary)), words.dictionary.cast(pa.binary()),
                    pa.array(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)))], names=["lang", "word", "n"])

    counted = sample.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words: dict[str, dict[bytes, int]] = {}
    for lang, word, n in sorted(counted.collect()):
        words.setdefault(lang, {})[bytes(word)] = n
    model = fit(words)
    scored = _scored(sample, model, ["lang"]).where("lang = best").groupBy("lang").agg(
        F.percentile_approx("entropy", ACCEPTED, 10_000).alias("limit")).collect()
    limits = {r["lang"]: r["limit"] for r in scored}
    model.limits = np.array([limits.get(lang, np.inf) for lang in model.languages])
    return model


def _scored(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """``keep``, the best language (null without letters), its cross-entropy and its probability."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # bounded by the sample it was fitted on
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*keep).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array(known.languages, dtype=object)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = list(known.entropies(batch.column("text")))
            entropy, n = np.concatenate([e for e, _ in parts]), np.concatenate([c for _, c in parts])
            best, rows = entropy.argmin(axis=1), np.arange(len(entropy))
            least = entropy[rows, best]
            # Fifty characters are taken as independent evidence; more only repeat it.
            odds = 2.0 ** ((least[:, None] - entropy) * np.minimum(n, 50)[:, None])
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in keep), pa.array(np.where(n > 0, names[best], None), pa.string()),
                pa.array(least), pa.array(np.where(n > 0, 1 / odds.sum(axis=1), 0.0))], names=[*keep, "best", "entropy", "probability"])

    return docs.select(*keep, "text").mapInArrow(run, f"{schema}, best string, entropy double, probability double")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language: ``doc_id, lang_pred, score, entropy, accepted``.

    A null text, or one without a letter, is ``und`` with score 0 and not
    accepted; so is every text if the model knows no language.  Only ``doc_id``
    and ``text`` are read; every row is judged on its own.
    """
    ship_package(docs.sparkSession)
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("entropy"), F.lit(False).alias("accepted"))
    limits = F.create_map(*[F.lit(x) for lang, limit in zip(model.languages, model.limits.tolist()) for x in (lang, limit)])
    known = F.col("best").isNotNull()
    return _scored(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce("best", F.lit(UNKNOWN)).alias("lang_pred"), F.col("probability").alias("score"),
        F.when(known, F.col("entropy")).alias("entropy"), (known & (F.col("entropy") <= limits[F.coalesce("best", F.lit(""))])).alias("accepted"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, by models that never saw the held-out third."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = learn(docs.where(~held_out(docs["doc_id"])).select("lang", "text"))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "entropy", "accepted")
