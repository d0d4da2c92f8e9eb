"""Licence notices in texts, found through a positional index of their rarest words.

Every text is read once and leaves only the places of words that occur in some
licence notice. How many documents hold each of those words tells which are
rare. A notice is then looked up by its rarest word: a text without it costs
nothing more. Each place of a word, less the word's position in the notice, is a
place where the notice could begin, so intersecting these beginnings over
several words leaves those at which all of them stand in order.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.tables import table, written

#: Everything but ASCII letters and digits and characters beyond ASCII parts words.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """The usual words of a licence notice, and the phrases without which it does not count."""

    label: str
    words: str
    key_phrases: tuple[str, ...]


#: Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common notices, lower case and without punctuation.
NOTICES = (
    Notice("agpl", "under the terms of the gnu affero general public license", ("gnu affero general public license",)),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("source and binary forms", "with or without modification")),
    Notice("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa 4 0",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", ("permission to use copy modify and or distribute",)),
    Notice("lgpl", "under the terms of the gnu lesser general public license", ("gnu lesser general public license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("permission is hereby granted", "free of charge")),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)

#: A notice is looked up by so many of the rarest words of its key phrases before anything else is compared.
RARE_WORDS = 3


def _vocabulary(phrases: dict[str, str], notices: tuple[Notice, ...]) -> list[str]:
    return sorted({word for text in [*phrases, *(n.words for n in notices)] for word in text.split()})


def licence_words(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(doc_id, n_words, hits): how many words each text has, and where those of the vocabulary stand."""
    parts = documents.select(F.col("doc_id").cast("long"), F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), _BREAKS).alias("parts"))
    skipped = (F.get("parts", F.lit(0)) == "").cast("int")
    count = F.greatest(F.size("parts") - skipped - (F.element_at("parts", -1) == "").cast("int"), F.lit(0))

    def hit(word: Column, at: Column) -> Column:
        # Equal lengths in bytes: lower() changed nothing but A-Z.
        known = F.lower(word).isin(vocabulary) & (F.octet_length(word) == F.octet_length(F.lower(word)))
        return F.when(known, F.struct((at - skipped).alias("at"), F.lower(word).alias("word")))

    hits = F.filter(F.transform("parts", hit), lambda x: x.isNotNull())
    return parts.select("doc_id", count.cast("long").alias("n_words"), hits.alias("hits"))


def rarity(found: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """The inverse document frequency of every word of the vocabulary, over all documents."""
    present = F.array_distinct(F.transform("hits", lambda h: h["word"]))
    counted = found.select(F.explode(F.concat(present, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}  # at most one row per word of the vocabulary
    return {word: math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 1)) for word in vocabulary}


def _index(phrases: dict[str, str], notices: tuple[Notice, ...], idf: dict[str, float]) -> Column:
    """The words of every phrase and notice with their positions, rarest first, as one constant."""

    def parts(words: list[str], start: int = 0) -> list[dict]:
        placed = [{"word": word, "at": start + at, "weight": idf[word] + 1e-9} for at, word in enumerate(words)]
        return sorted(placed, key=lambda x: (-x["weight"], x["at"]))

    entries = [{"label": label, "phrase": True, "rare": parts(phrase.split()), "keys": [], "words": []} for phrase, label in phrases.items()]
    for notice in notices:
        keys = [part for key in notice.key_phrases for part in parts(key.split(), f" {notice.words} ".split(f" {key} ")[0].count(" "))]
        keys.sort(key=lambda x: (-x["weight"], x["at"]))
        entries.append({"label": notice.label, "phrase": False, "rare": keys[:RARE_WORDS], "keys": keys[RARE_WORDS:], "words": parts(notice.words.split())})
    part = "array<struct<word: string, at: int, weight: double>>"
    return F.from_json(F.lit(json.dumps(entries)), f"array<struct<label: string, phrase: boolean, rare: {part}, keys: {part}, words: {part}>>")


def _beginnings(part: Column) -> Column:
    """Where a phrase would have to begin for its word to stand where the text has this word."""
    return F.transform(F.filter("hits", lambda h: h["word"] == part["word"]), lambda h: h["at"] - part["at"])


def _places(parts: Column, among: Column) -> Column:
    """Those of the beginnings at which every part stands in its place."""
    return F.aggregate(parts, among, lambda left, part: F.when(F.size(left) > 0, F.array_intersect(left, _beginnings(part))).otherwise(left))


def _labels(found: Column) -> Column:
    """Distinct labels, sorted and comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")


def scan_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns a row per document: doc_id, n_words, n_base (places of all phrases),
    first_word and last_word (the first and last of them, counted in words from
    0, else null), base_labels (of phrases), labels (of notices too) and score: 1
    with a phrase, else the largest share of a notice, weighted by rarity, that
    stands in place.

    A null or empty text has no words, no labels and the score 0. Repeated rows
    each give a row, an empty table gives none, and other columns are ignored.
    """
    vocabulary = _vocabulary(phrases, notices)
    found = written(licence_words(documents, vocabulary), "licence-words")
    idf = rarity(found, vocabulary)
    looked_up = F.transform(_index(phrases, notices, idf), lambda x: F.struct(x.alias("entry"), _places(x["rare"], _beginnings(x["rare"][0])).alias("at")))
    some = found.select("doc_id", "n_words", "hits", F.filter(looked_up, lambda x: F.size(x["at"]) > 0).alias("some"))

    def judged(x: Column) -> Column:
        entry, at = x["entry"], x["at"]
        total = F.aggregate(entry["words"], F.lit(0.0), lambda left, part: left + part["weight"])
        stands = F.aggregate(entry["words"], F.lit(0.0), lambda left, part: left + F.when(F.arrays_overlap(at, _beginnings(part)), part["weight"]).otherwise(0.0))
        share = F.when(entry["phrase"], 1.0).otherwise(F.least(stands / total, F.lit(1.0)))
        proven = F.size(_places(entry["keys"], at)) > 0
        return F.struct(entry["label"].alias("label"), entry["phrase"].alias("phrase"), at.alias("at"), share.alias("share"), proven.alias("proven"))

    judged_rows = some.select("doc_id", "n_words", F.transform("some", judged).alias("some"))
    phrase = F.filter("some", lambda x: x["phrase"])
    rows = judged_rows.select("*", phrase.alias("phrases"), F.flatten(F.transform(phrase, lambda x: x["at"])).alias("places"))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        _labels(F.col("phrases")).alias("base_labels"),
        _labels(F.filter("some", lambda x: x["proven"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("some", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in the whole documents table."""
    return scan_licences(table(spark, folder, "documents"))
