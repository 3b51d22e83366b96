"""Find licences in texts with MinHash bands over overlapping windows.

The known templates are short notices and passages of ``PASSAGE_WORDS`` words
from whole licence texts.  Passages begin at every ``PASSAGE_STEP``-th word, so a
text that quotes ``PASSAGE_WORDS + PASSAGE_STEP - 1`` words of a licence in a row
holds one of them whole.  A passage that also stands in another licence names
neither and is left out.

Texts and templates are cut into windows of ``WINDOW`` word shingles.  Each window
gets five MinHash values, one per band; a text window that agrees with a
template's window in any band retrieves the template.  Texts move on by half a
window, so the shortest notice, of ``WINDOW - 1`` shingles, always lies whole in
some window, with a Jaccard similarity of at least (WINDOW - 1) / WINDOW.  Five
bands then miss it once in a thousand times; longer templates have windows that
are equal to the text's and are never missed.  Each retrieved template is
verified by the exact share of its shingles around that place.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import checkpointed, let
from geopulse.session import table_path

SHINGLE_WORDS = 3
WINDOW = 4
# Share of a notice's shingles that a text must contain in one place.
CONTAINED = 0.9
PASSAGE_WORDS = 30
PASSAGE_STEP = 15
# Texts are searched in blocks that begin every BLOCK shingles and overlap by a passage.
BLOCK = 96
# Templates and their keys are broadcast, so their number is checked.
MAX_TEMPLATES = 10_000

NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "licensed under the GNU General Public License, version 3",
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "AGPL-3.0": ["GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL": ["licensed under the GNU Lesser General Public License",
             "GNU Lesser General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights",
                "dedicated to the public domain under CC0 1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

# One constant per band; combining it with a hash reorders all hashes at random.
_MASKS = [-7046029254386353131, 4354685564936845355, -3750763034362895579, 7809847782465536322, -1442695040888963407]


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """Hashes of the word shingles, in order."""
    return let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, SHINGLE_WORDS)])))


def _passages(words: Column) -> Column:
    """Overlapping passages of ``PASSAGE_WORDS`` words; a shorter text is one passage."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - PASSAGE_WORDS, F.lit(0)), F.lit(PASSAGE_STEP)),
                       lambda at: F.slice(words, at + 1, F.lit(PASSAGE_WORDS)))


def _band_keys(shingles: Column, step: int) -> Column:
    """The keys of all windows that begin at every ``step``-th shingle, band after band."""
    def band(number: int, mask: int) -> Column:
        # The low bits of a key name its band; least() skips the nulls beyond the text's end.
        return let(F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(mask))), lambda mixed: F.transform(
            F.sequence(F.lit(0), F.size(mixed) - 1, F.lit(step)),
            lambda at: F.least(*[F.get(mixed, at + j) for j in range(WINDOW)]).bitwiseAND(F.lit(-8)) + number))

    return F.when(F.size(shingles) > 0, F.flatten(F.array(*[band(b, mask) for b, mask in enumerate(_MASKS)])))


def _best_place(shingles: Column, wanted: Column) -> Column:
    """``(contained, at)``: the largest share of ``wanted`` in one place, and the shingle where that begins.

    A place is tried wherever one of the notice's shingles stands.
    """
    def place(x: Column, i: Column) -> Column:
        start = F.greatest(i - F.array_position(wanted, x).cast("int") + 1, F.lit(0))
        found = F.array_intersect(wanted, F.slice(shingles, start + 1, F.size(wanted)))
        return F.when(F.array_contains(wanted, x), F.struct(
            (F.size(found) / F.size(F.array_distinct(wanted))).alias("contained"), (-start).alias("at")))

    return let(F.array_max(F.transform(shingles, place)), lambda best: F.struct(
        best["contained"].alias("contained"), (-best["at"]).alias("at")))


def templates(notices: DataFrame) -> DataFrame:
    """``template, license, wanted``: the shingles of each notice, or of each telling passage of a longer text."""
    cut = checkpointed(notices.select("license", _words(F.col("notice")).alias("words")).select(
        "license", (F.size("words") > PASSAGE_WORDS).alias("long"), F.explode(let(F.col("words"), _passages)).alias("passage"))
        .select("license", "long", _shingles(F.col("passage")).alias("wanted")).where("size(wanted) > 0")
        .groupBy("license", "wanted").agg(F.min("long").alias("long")).withColumn("template", F.xxhash64("license", "wanted")))
    owners = cut.select("license", F.explode("wanted").alias("shingle")).distinct()
    wanted = cut.where("long").select("template", F.col("license").alias("own"), F.array_distinct("wanted").alias("wanted"))
    shared = (wanted.select("template", "own", F.size("wanted").alias("n"), F.explode("wanted").alias("shingle")).join(owners, "shingle")
              .where("license <> own").groupBy("template", "license", "n").count().where(F.col("count") >= CONTAINED * F.col("n")))
    return cut.join(shared, "template", "left_anti").select("template", "license", "wanted")


def find_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``doc_id, license, contained, at`` for every licence found in every text.

    ``notices`` holds ``license, notice``; a notice may be a whole licence text,
    which any of its passages reveals.  ``contained`` is the best share of a
    template's shingles found in one place, ``at`` the word where that begins.  A
    null or short text has no licence.  Rows that share a ``doc_id`` are
    reported together; rows without one are reported under null.
    """
    known = checkpointed(templates(notices))
    if known.count() > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} notices and passages")
    keys = checkpointed(known.select("template", F.explode(_band_keys(F.col("wanted"), 1)).alias("key")).distinct())
    blocks = docs.select("doc_id", F.explode(let(_shingles(_words(F.col("text"))), lambda s: F.when(F.size(s) > 0, F.transform(
        F.sequence(F.lit(0), F.size(s) - 1, F.lit(BLOCK)),
        lambda at: F.struct(at.alias("begin"), F.slice(s, at + 1, F.lit(BLOCK + PASSAGE_WORDS)).alias("part")))))).alias("b"))
    hits = (blocks.select("doc_id", "b.begin", "b.part", F.explode(_band_keys(F.col("b.part"), WINDOW // 2)).alias("key"))
            .join(F.broadcast(keys), "key").select("doc_id", "begin", "part", "template").distinct())
    return (hits.join(F.broadcast(known), "template")
            .select("doc_id", "license", "begin", _best_place(F.col("part"), F.col("wanted")).alias("best"))
            .select("doc_id", "license", "best.contained", (F.col("begin") + F.col("best.at")).alias("at")).where(F.col("contained") >= CONTAINED)
            .groupBy("doc_id", "license").agg(F.max("contained").alias("contained"),
                                              F.max_by("at", F.struct("contained", -F.col("at"))).alias("at")))


def known_notices(spark: SparkSession) -> DataFrame:
    """The notices of :data:`NOTICES` and the licence texts of the folder ``licenses`` as a table."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows += [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (resources.files(__package__) / "licenses").iterdir()]
    return spark.createDataFrame(rows, "license string, notice string")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the documents declare or quote."""
    return find_notices(spark.read.parquet(table_path(root, "documents")), known_notices(spark))
