"""Licence notices in texts, found by where their rare words stand.

Notices are indexed by their rarest words.  How rare a word is comes from a
count over all texts.  A text's rare words are looked up; each says where the
notice would begin if the word belonged to it.  Where enough words agree on a
place, the notice's key phrase must stand there too.

Some phrases count as a licence wherever they stand, with or without a notice.
"""

import json
import posixpath
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.session import work_folder

# Phrases that always count, and their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

# Label, usual wording of the notice, and the phrase that it can't be without.
NOTICES = [
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "general public license version 3"),
    ("lgpl", "licensed under the GNU Lesser General Public License", "lesser general public license"),
    ("agpl", "licensed under the GNU Affero General Public License", "affero general public license"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "attribution noncommercial"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "attribution sharealike"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "waived all copyright"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "released into the public domain"),
]

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower case: all ASCII but letters and digits
INDEXED = 8  # rarest words of a notice that are looked up
LEAST_SHARE = 0.5  # of them that must stand in place
STRINGS = "array<string>"
ENTRIES = "array<struct<notice: int, at: int>>"
HITS = "array<struct<word: string, place: int>>"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    # The Kelvin sign is the one character beyond ASCII whose lower case is an ASCII letter.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ⓚ"))
    return F.array_remove(F.split(F.lower(plain), WORD_BREAK), "")


def _words(text: str) -> list[str]:
    return [w for w in re.split(WORD_BREAK, text.lower()) if w]


def _offset(words: list[str], phrase: list[str]) -> int:
    """Where the phrase begins in the words; it must be there."""
    return next(k for k in range(len(words)) if words[k : k + len(phrase)] == phrase)


def _constant(value, kind: str) -> Column:
    """A nested value in one expression; one for each of its parts would take seconds to build."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _places(phrases: list[list[str]]) -> Column:
    """``phrase, place`` of all places where a phrase stands in ``words``; only texts with all its words (``seen``) are searched for it."""

    def starts(phrase: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size("words") - F.size(phrase["words"])), lambda at: F.slice("words", at + 1, F.size(phrase["words"])) == phrase["words"])

    listed = _constant([{"number": k, "words": p} for k, p in enumerate(phrases)], "array<struct<number: int, words: array<string>>>")
    possible = F.filter(listed, lambda p: (F.size("words") >= F.size(p["words"])) & F.forall(p["words"], lambda w: F.array_contains("seen", w)))
    return F.flatten(F.transform(possible, lambda p: F.transform(starts(p), lambda at: F.struct(p["number"].alias("phrase"), at.alias("place")))))


def word_counts(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts each of the given words stands."""
    held = docs.select(F.explode(F.array_intersect(_constant(words, STRINGS), words_of(F.col("text")))).alias("word"))
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def find_licences(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of every row.

    ``docs`` has doc_id and text; other columns are ignored.  ``n_base`` counts
    the places of ``phrases``; first and last word are the smallest and largest
    word number, from 0, at which one begins (null if there is none).
    ``base_labels`` are theirs, ``labels`` also those of the notices found, both
    sorted and joined by commas.  ``score`` is the share of a notice's rare words
    that stand in place, at most, and 1 where a phrase of ``phrases`` stands.

    Null and empty texts have no words and no labels.  Repeated rows, and rows
    without doc_id, are judged each for itself.
    """
    spark = docs.sparkSession
    base = [_words(p) for p, _ in phrases]
    wordings, keys = [_words(w) for _, w, _ in notices], [_words(k) for _, _, k in notices]
    every = base + [k for k in map(list, dict.fromkeys(map(tuple, keys))) if k not in base]
    vocabulary = sorted({w for words in wordings + every for w in words})
    counts = word_counts(docs, vocabulary)
    rarest = [sorted(set(words), key=lambda w: (counts[w], w))[:INDEXED] for words in wordings]
    least = [max(2, -int(-len(r) * LEAST_SHARE // 1)) for r in rarest]
    postings: dict[str, list] = {}
    for n, words in enumerate(wordings):
        for at, word in enumerate(words):
            if word in rarest[n]:
                postings.setdefault(word, []).append({"notice": n, "at": at})
    key_places = [[{"notice": n, "at": _offset(wordings[n], k)} for n, k in enumerate(keys) if k == phrase] for phrase in every]

    known = docs.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("seen", F.array_intersect(_constant(vocabulary, STRINGS), "words"))
    index = _constant([{"words": words, "least": need} for words, need in zip(rarest, least, strict=True)], "array<struct<words: array<string>, least: int>>")
    enough = F.exists(index, lambda notice: F.size(F.array_intersect(notice["words"], "seen")) >= notice["least"])
    hits = F.filter(F.transform("words", lambda w, at: F.struct(w.alias("word"), at.alias("place"))), lambda h: F.array_contains(_constant(sorted(postings), STRINGS), h["word"]))
    scanned = known.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
        _places(every).alias("phrases"), F.when(enough, hits).otherwise(F.array().cast(HITS)).alias("hits"),
    )
    path = posixpath.join(work_folder(spark, "licences"), "scanned")
    scanned.write.parquet(path)
    scanned = spark.read.parquet(path)

    # Every word and phrase found says where a notice would begin.
    by_word = scanned.select("row", F.explode("hits").alias("h")).select("row", "h.*", F.explode(F.element_at(_constant(postings, f"map<string, {ENTRIES}>"), F.col("h.word"))).alias("p"))
    by_phrase = scanned.where(F.size("hits") > 0).select("row", F.explode("phrases").alias("h")).select("row", F.lit(None).cast("string").alias("word"), "h.place", F.explode(F.get(_constant(key_places, f"array<{ENTRIES}>"), F.col("h.phrase"))).alias("p"))
    labels, sizes = _constant([n[0] for n in notices], STRINGS), _constant([len(r) for r in rarest], "array<int>")
    found = (
        by_word.unionByName(by_phrase)
        .groupBy("row", F.col("p.notice").alias("notice"), (F.col("place") - F.col("p.at")).alias("begin"))
        .agg(F.size(F.collect_set("word")).alias("agree"), F.max(F.col("word").isNull()).alias("key"))
        .where(F.col("key") & (F.col("agree") >= F.get(_constant(least, "array<int>"), F.col("notice"))))
        .groupBy("row")
        .agg(F.collect_set(F.get(labels, F.col("notice"))).alias("own"), F.max(F.col("agree") / F.get(sizes, F.col("notice"))).alias("share"))
    )
    always = F.filter("phrases", lambda p: p["phrase"] < len(base))
    base_labels = F.array_distinct(F.transform("base", lambda p: F.get(_constant([label for _, label in phrases], STRINGS), p["phrase"])))
    return (
        scanned.select("row", "doc_id", "n_words", always.alias("base"))
        .join(found, "row", "left")
        .select(
            "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
            F.array_min("base.place").cast("long").alias("first_word"), F.array_max("base.place").cast("long").alias("last_word"),
            F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("own", F.array().cast("array<string>")))), ",").alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
