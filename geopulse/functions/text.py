"""Text normalisation for code-book descriptions and theme codes."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Theme-code words that carry no topic: taxonomy prefixes and filler, compared ignoring case.
THEME_NOISE_WORDS = ["TAX", "GENERAL", "WB", "EPU", "USPEC", "CRISISLEX"]


def clean_text(col: Column | str) -> Column:
    """Lower-case, keep only a-z and white space, collapse white space, trim."""
    c = F.col(col) if isinstance(col, str) else col
    letters = F.regexp_replace(F.lower(c), r"[^a-z\s]", "")
    return F.trim(F.regexp_replace(letters, r"\s+", " "))


def theme_stop_words() -> list[str]:
    """Lower-cased words dropped from theme tokens: English function words plus theme noise."""
    english = StopWordsRemover.loadDefaultStopWords("english")
    return sorted({w.lower() for w in english} | {w.lower() for w in THEME_NOISE_WORDS})


def theme_tokens(theme: Column | str, stop_words: list[str] | None = None) -> Column:
    """Split a theme code on ``_`` into word tokens, dropping empty pieces and stop words.

    Order, repeats and case are kept; numbers stay.
    """
    c = F.col(theme) if isinstance(theme, str) else theme
    words = stop_words if stop_words is not None else theme_stop_words()
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(F.split(c, "_"),
                    lambda x: (x != F.lit("")) & ~F.array_contains(stop, F.lower(x)))
