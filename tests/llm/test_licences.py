"""Licence phrases and notices against a plain search through the words."""

import re

from pyspark.sql import functions as F

from roadflow.llm import licences

TEXTS = [
    None,
    "",
    " .. ",
    "Licensed under the Apache License, Version 2.0.",
    "the MIT License MIT license, and cc-by / CC BY-NC 4.0",
    "gnu general public licence; GNU General Public License",
    "apacheé license apache_license",
    "KMIT license",  # the Kelvin sign lower-cases to k, but is a letter of its own
    "Permission is hereby granted, free of charge, to any person",
    "permission to use is hereby granted to any person",
    "word " * 30_000 + "mit license",
    "mit license " * 3000,
]


def plain(text: str | None) -> tuple:
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    rows = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[4])], "doc_id long, text string")
    found = licences.scan_licences(rows.withColumns({"hits": F.lit(1), "at": F.lit(2), "score": F.lit("x")})).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        text = TEXTS[4 if r.doc_id is None else r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in found}
    assert labels[3] == "apache,apache-2.0" and labels[4] == "cc-by,cc-by-nc-4.0,mit"
    assert labels[8] == "mit" and labels[9] == ""
    assert licences.scan_licences(rows.limit(0)).count() == 0
