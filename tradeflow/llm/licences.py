"""Licence notices found with a positional index of rare licence words.

The index holds, for each licence template, the rarest words of its key phrase
(highest inverse document frequency over all documents) and their places. Each
occurrence in a document votes for the place where the template would begin. A
place with enough votes is confirmed by the key phrase, word for word. As every
key phrase has its own words in the index, none is missed, however common it is
or whatever other notices stand beside it. Fixed phrases ("mit license") are
located exactly. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of these characters: ASCII letters, digits, and all beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: First words of "... license", and the labels they stand for.
PHRASES = {"mit": "mit", "apache": "apache", "general public": "gpl"}

#: Label, opening words of a notice, and the phrase within that must be there.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license", "use this file except in compliance"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc", "licensed under cc by", "licensed under cc by"),
    ("cc", "licensed under a creative commons attribution", "creative commons attribution"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "free and unencumbered software released into the public domain", "unencumbered software"),
)


@dataclass(frozen=True)
class LicenceParams:
    """``votes``: index words of each template, all of which must agree on a place; no key phrase has fewer words."""

    votes: int = 2


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def _count_words(text: Column) -> Column:
    return F.size(words(text))


def index_words(docs: DataFrame, text: Column, most: int) -> list[list[str]]:
    """For each template, the ``most`` words of its key phrase that the fewest documents contain."""
    vocabulary = sorted({w for _, _, key in TEMPLATES for w in key.split()})
    found = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), words(F.lower(text)))).alias("word"))
    # one row per template word at most
    seen = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return [sorted(set(key.split()), key=lambda w: (seen.get(w, 0), w))[:most] for _, _, key in TEMPLATES]


def _template_votes(tokens: Column, keys: Column, rare: list[list[str]]) -> Column:
    """Where each occurrence of an index word puts the begin of each template that has it, sorted."""
    postings = [(w, t, at) for t, (_, notice, _) in enumerate(TEMPLATES) for at, w in enumerate(notice.split()) if w in rare[t]]
    index = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(t).alias("t"), F.lit(at).alias("at")) for w, t, at in postings])
    numbered = F.transform(tokens, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    places = F.filter(numbered, lambda p: F.array_contains(keys, p["w"]))
    votes = F.flatten(
        F.transform(
            places,
            lambda p: F.transform(
                F.filter(index, lambda e: e["word"] == p["w"]),
                lambda e: F.struct(e["t"].alias("t"), (p["i"] - e["at"]).alias("start")),
            ),
        )
    )
    return F.array_sort(votes)


def find_licences(docs: DataFrame, text: Column, keep: list[str], params: LicenceParams = LicenceParams()) -> DataFrame:
    """``docs``' columns ``keep`` with word counts, phrase places and licence labels.

    ``n_base`` counts the fixed phrases, ``first_word`` and ``last_word`` are
    their first and last places in words from 0 (NULL without any), and
    ``base_labels`` their labels. ``labels`` adds those of the templates.
    ``score`` rises from 0 with the number of finds. NULL is an empty text.
    """
    text = F.coalesce(text, F.lit(""))
    rare = index_words(docs, text, params.votes)
    every = F.array(*map(F.lit, sorted({w for each in rare for w in each})))
    phrase = rf"(?i)(?<!{WORD})({'|'.join(p.replace(' ', GAP) for p in PHRASES)}){GAP}license(?!{WORD})"
    rows = docs.select(*keep, text.alias("_text"))
    rows = rows.select(*keep, "_text", words(F.lower("_text")).alias("_words"))
    none = F.array().cast("array<string>")
    marked = rows.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.when(F.col("_text").rlike("(?i)license"), F.regexp_extract_all("_text", F.lit(phrase), F.lit(1))).otherwise(none).alias("_finds"),
        F.col("_words").alias("_tokens"),
        # the file's index words; a column of its own, so that no lambda computes it anew
        F.array_intersect(every, F.col("_words")).alias("_keys"),
        F.col("_text"),
    )
    marked = marked.withColumn("_votes", F.when(F.size("_keys") >= params.votes, _template_votes(F.col("_tokens"), F.col("_keys"), rare)))
    least = F.lit(params.votes)
    # equal votes stand together once sorted
    starts = F.array_distinct(F.filter("_votes", lambda v, i: (i >= least - 1) & (F.get(F.col("_votes"), i - (least - 1)) == v)))
    phrases = F.array(
        *[
            F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, key.split())).alias("key"), F.lit(f" {notice} ".split(f" {key} ")[0].count(" ") if not notice.startswith(key) else 0).alias("at"))
            for label, notice, key in TEMPLATES
        ]
    )

    def confirmed(v: Column) -> Column:
        wanted = F.get(phrases, v["t"])
        begin = v["start"] + wanted["at"]
        return (begin >= 0) & (F.slice(F.col("_tokens"), F.greatest(begin, F.lit(0)) + 1, F.size(wanted["key"])) == wanted["key"])

    by_template = F.transform(F.filter(starts, confirmed), lambda v: F.get(phrases, v["t"])["label"])
    any_base = F.size("_finds") > 0
    parts = F.split("_text", phrase)
    last_length = F.when(F.lower(F.element_at("_finds", -1)).startswith("general"), 3).otherwise(2)
    marked = marked.select(
        *keep,
        "n_words",
        F.size("_finds").cast("long").alias("n_base"),
        F.when(any_base, _count_words(F.get(parts, F.lit(0)))).cast("long").alias("first_word"),
        F.when(any_base, F.col("n_words") - _count_words(F.element_at(parts, -1)) - last_length).cast("long").alias("last_word"),
        F.transform(
            "_finds",
            lambda f: F.when(F.lower(f) == "mit", PHRASES["mit"]).when(F.lower(f) == "apache", PHRASES["apache"]).otherwise(PHRASES["general public"]),
        ).alias("_base"),
        F.coalesce(by_template, none).alias("_more"),
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return marked.select(
        *keep,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        joined(F.col("_base")).alias("base_labels"),
        joined(F.concat("_base", "_more")).alias("labels"),
        (1 - F.exp(-(F.col("n_base") + F.size("_more")))).alias("score"),
    )
