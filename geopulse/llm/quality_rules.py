"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule evaluated once; the ledger stores
the measurements and one bit per failed rule.  A policy is a named, versioned
set of rules: applying one, comparing two, or asking what a single rule costs
are bit operations on the ledger and never read the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import let, words_of
from geopulse.session import table_path

SYMBOLS = "#*$%&|<>"

# Rule -> when a text fails it, over the measurements.  A rule keeps its place, which is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_exclamations > 3 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 40 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

# Policy -> the rules that reject a text.  A published policy is never edited; changes get a new name.
POLICIES = {
    "base": ["few_words", "repeated_phrases"],
    "prose-1": ["few_words", "repeated_phrases", "symbols", "shouting", "capitals", "long_words", "repeated_lines"],
}
DEFAULT_POLICY = "prose-1"


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeat_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in ``words``.

    Each window's hash gives its low bits to the window's position, so one sort
    of plain integers makes equal windows neighbours and keeps where they are.
    Each repeated window then adds the words up to the next one.
    """
    def keys(bits: Column) -> Column:
        key = lambda w, i: F.call_function("shiftleft", F.call_function(
            "shiftright", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits), bits).bitwiseOR(i.cast("long"))
        return F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), key))

    def count(sorted_keys: Column, bits: Column) -> Column:
        window = lambda key: F.call_function("shiftright", key, bits)
        same = lambda key, j: F.coalesce(window(F.get(sorted_keys, j)) == window(key), F.lit(False))
        repeated = F.filter(sorted_keys, lambda key, k: same(key, k - 1) | same(key, k + 1))
        places = F.sort_array(F.transform(repeated, lambda key: key - F.call_function("shiftleft", window(key), bits)))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    bits_needed = F.length(F.bin(F.size(words).cast("long"))).cast("int")
    return let(bits_needed, lambda bits: let(keys(bits), lambda k: count(k, bits)))


def _count_chars(text: Column, kind: str) -> Column:
    return F.regexp_count(text, F.lit(kind)).cast("long")


def _measure_words(marks: Column, words: Column, lines: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_chars(marks, f"[{SYMBOLS}]").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        _count_chars(marks, "!").alias("n_exclamations"),
        _count_chars(marks, r"\p{Lu}").alias("n_capitals"),
    )


def measure(text: Column) -> Column:
    """All measurements of a text as one struct, each computed once; a null text measures as empty.

    Lines are split at ``\\n`` and count if they hold a word.
    """
    has_word = lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != ""
    return let(F.coalesce(text, F.lit("")), lambda t: let(words_of(t), lambda words: let(
        F.filter(F.split(t, "\n"), has_word), lambda lines: let(
            F.regexp_replace(t, rf"[^{SYMBOLS}!\p{{Lu}}]+", ""), lambda marks: _measure_words(marks, words, lines)))))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per input row: ``row`` (the whole input row), ``measured`` and ``failed``, a bit per failed rule.

    Rows are judged on their own, so repeated rows and repeated or null ids make
    no difference.  An empty or null text has no words and fails ``few_words``.
    """
    measured = docs.select(F.struct("*").alias("row"), measure(docs["text"]).alias("measured"))
    bits = [F.when(F.expr(rule.replace("n_", "m.n_").replace("word_chars", "m.word_chars")), F.lit(1 << i)).otherwise(F.lit(0))
            for i, rule in enumerate(RULES.values())]
    return measured.withColumnRenamed("measured", "m").select(
        "row", F.col("m").alias("measured"), reduce(Column.bitwiseOR, bits).cast("long").alias("failed"))


def fails(failed: Column, policy: str) -> Column:
    """Whether a ledger row is rejected by ``policy``."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """What each rule of a policy costs: ``rule, failed, failed_alone``.

    ``failed_alone`` counts the rows that the policy would keep without that rule.
    """
    mask = policy_mask(policy)
    hit = F.col("failed").bitwiseAND(F.lit(mask))
    names = list(RULES)
    bits = {rule: 1 << names.index(rule) for rule in POLICIES[policy]}
    counted = ledger.agg(*[F.count_if(c).alias(f"{rule}.{kind}") for rule, b in bits.items()
                           for kind, c in (("all", hit.bitwiseAND(F.lit(b)) != 0), ("alone", hit == b))])
    return counted.select(F.inline(F.array(*[F.struct(
        F.lit(rule).alias("rule"), F.col(f"`{rule}.all`").alias("failed"), F.col(f"`{rule}.alone`").alias("failed_alone"))
        for rule in bits])))


def keep_quality(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` that ``policy`` doesn't reject, with their columns as they are."""
    return rule_ledger(docs).where(~fails(F.col("failed"), policy)).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of every document under the default policy."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    m = [F.col(f"measured.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rule_ledger(docs).select("row.doc_id", *m, fails(F.col("failed"), "base").alias("base_failed"),
                                    (~fails(F.col("failed"), DEFAULT_POLICY)).alias("kept"), "failed",
                                    F.col("measured.n_exclamations"), F.col("measured.n_capitals"), F.col("measured.n_lines"))
