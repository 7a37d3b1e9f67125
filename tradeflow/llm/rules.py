"""Quality rules: repetition and length limits, and divergence from the language.

Each text's histogram of character classes and of its language's commonest
words is compared with the same histogram over all texts of that language, by
Jensen-Shannon distance. A text too short for a histogram is not judged by it.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.shared import stored

#: The commonest words of each language; texts of other languages are judged by characters alone.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"),
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "it", "for"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
}
COUNTED = 10
_GAP = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"


@dataclass(frozen=True)
class QualityParams:
    """Largest distances kept, and the least characters and words for a judgement."""

    max_character_distance: float = 0.26
    max_word_distance: float = 0.22
    min_characters: int = 200
    min_words: int = 100


def _language(lang: Column) -> Column:
    """The language part of a tag such as ``pt`` or ``pt-BR``, else ""; two or three letters bound how many there are."""
    return F.coalesce(F.regexp_extract(F.lower(lang), r"^([a-z]{2,3})(?:[-_]|$)", 1), F.lit(""))


def _without(text: str | Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def _with_histograms(rows: DataFrame) -> DataFrame:
    """Adds ``_chars`` and ``_common`` to rows with ``_text``, ``_tokens`` and ``_lang``.

    ``_chars`` counts lower-case letters, capitals, digits, symbols and other
    characters; ``_common`` each common word that stands between two spaces.
    """
    rows = rows.withColumn("_rest", F.regexp_replace("_text", r"[\p{Ll}\s]+", ""))
    rows = rows.withColumn("_plain", F.regexp_replace("_rest", r"\p{L}+", ""))
    small = F.greatest(F.col("word_chars") - F.char_length("_rest"), F.lit(0))
    capitals = F.char_length("_rest") - F.char_length("_plain")
    digits = F.char_length("_plain") - _without("_plain", "[0-9]+")
    symbols = F.char_length("_plain") - _without("_plain", _SYMBOLS)
    classes = [small, capitals, digits, symbols, F.char_length("_plain") - digits - symbols]

    def times(n: int) -> Column:
        word = F.get(F.get(F.array(*[F.array(*[F.lit(f" {w} ") for w in ws]) for ws in COMMON_WORDS.values()]), F.col("_place")), F.lit(n))
        return (F.octet_length("_text") - F.octet_length(F.replace(F.col("_text"), word, F.lit("")))) / F.octet_length(word)

    known = list(COMMON_WORDS)
    rows = rows.withColumn("_place", F.when(F.col("_lang").isin(known), F.array_position(F.array(*map(F.lit, known)), F.col("_lang")).cast("int") - 1))
    found = [F.coalesce(times(n), F.lit(0.0)) for n in range(COUNTED)]
    rows = rows.withColumns({"_chars": F.array(*[c.cast("double") for c in classes]), "_common": F.array(*found)})
    return rows.drop("_rest", "_plain", "_place")


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1.0)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance, 0 to 1, between two arrays of shares that each add up to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(_sum(F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)), F.lit(0.0)))


def _with_rest(common: Column, n_words: Column) -> Column:
    """Word counts completed by the number of all other words."""
    return F.concat(common, F.array(F.greatest(n_words - _sum(common), F.lit(0.0))))


def _tokenised(docs: DataFrame, text: Column, lang: Column, keep: list[str]) -> DataFrame:
    rows = docs.select(*keep, F.coalesce(text, F.lit("")).alias("_text"), _language(lang).alias("_lang"))
    return rows.withColumn("_tokens", F.array_remove(F.split("_text", _GAP), ""))


def language_references(counted: DataFrame) -> DataFrame:
    """Histograms over all texts of each language, and of those without one: under 20,000 short rows."""
    chars = F.array(*[F.sum(F.col("_chars")[i]) for i in range(5)])
    common = F.array(*[F.sum(F.col("_common")[i]) for i in range(COUNTED)])
    totals = counted.groupBy("_lang").agg(chars.alias("c"), common.alias("w"), F.sum("n_words").cast("double").alias("n"))
    return totals.select(
        "_lang",
        _shares(F.col("c"), _sum(F.col("c"))).alias("_ref_chars"),
        _shares(_with_rest(F.col("w"), F.col("n")), F.col("n")).alias("_ref_words"),
    )


def repeated_window_words(tokens: Column) -> tuple[Column, ...]:
    """Steps to the hash of every run of eight words: pairs, then fours, then eights."""
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return hashed, *(lambda a, n=n: F.zip_with(F.slice(a, 1, F.greatest(F.size(a) - n, F.lit(0))), F.slice(a, n + 1, F.greatest(F.size(a) - n, F.lit(0))), lambda x, y: F.xxhash64(x, y)) for n in (1, 2, 4))


def assess_quality(docs: DataFrame, text: Column, lang: Column, keep: list[str], params: QualityParams = QualityParams()) -> DataFrame:
    """``docs``' columns ``keep`` with counts, distances and the verdict ``kept``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside runs of eight words that the text has
    twice or more. ``base_failed`` holds for under 20 words or if over 30 % of
    the words are repeated. A NULL text has no words; texts whose language is
    NULL or no language tag are compared with each other. Repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    rows = _tokenised(docs, text, lang, keep)
    lines = F.filter(F.split("_text", "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    hashed, pairs, fours, eights = repeated_window_words(F.col("_tokens"))
    rows = rows.withColumns({"n_words": F.size("_tokens").cast("long"), "_lines": lines, "_runs": hashed})
    for longer in (pairs, fours, eights):
        rows = rows.withColumn("_runs", longer(F.col("_runs")))
    rows = rows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_runs")) < F.size("_runs"),
            F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, i: F.coalesce(F.get(F.col("_sorted"), i)["h"] == x["h"], F.lit(False))
    twice = F.filter("_sorted", lambda x, i: same(x, i + 1) | same(x, i - 1))
    rows = rows.withColumn("_at", F.array_sort(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(F.transform("_at", lambda at, k: F.least(F.lit(8), F.coalesce(F.get(F.col("_at"), k + 1) - at, F.lit(8)))), F.lit(0), lambda a, x: a + x)
    rows = _with_histograms(rows.withColumn("word_chars", F.char_length(F.array_join("_tokens", "")).cast("long")))
    counted = rows.select(
        *keep,
        "n_words",
        "word_chars",
        (F.octet_length("_text") - F.octet_length(F.regexp_replace("_text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "_lang",
        "_chars",
        "_common",
    )
    # the texts are read once; both the references and the verdicts come from the counts
    counted = stored(counted)
    judged = counted.join(F.broadcast(language_references(counted)), "_lang", "left")
    n = F.col("n_words").cast("double")
    judged = judged.withColumns(
        {
            "character_distance": F.when(
                F.col("word_chars") >= params.min_characters,
                jensen_shannon(_shares(F.col("_chars"), _sum(F.col("_chars"))), F.col("_ref_chars")),
            ),
            "word_distance": F.when(
                (F.col("n_words") >= params.min_words) & F.col("_lang").isin(*COMMON_WORDS),
                jensen_shannon(_shares(_with_rest(F.col("_common"), n), n), F.col("_ref_words")),
            ),
            "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        }
    )
    near = (F.coalesce("character_distance", F.lit(0.0)) <= params.max_character_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= params.max_word_distance
    )
    return judged.withColumn("kept", ~F.col("base_failed") & near).drop("_lang", "_chars", "_common", "_ref_chars", "_ref_words")
