"""Licence phrases against a plain search, and notices in texts made up here."""

import re

import pytest

from brigade.llm import licences

FILLER = "the river runs past an old mill where two brothers once ground flour for every village between here and the sea"
TEXTS = [
    None, "", " \n", "cc", "cc by", "CC-BY cc  by\tcc by", "cc bye", "xcc by", "all rights reserved all rights reserved.", "ALL RIGHTS\nRESERVED", "all rights are reserved",
    "general public license é general public licensé", "ccéby", "cc é by", "rights reserved", f"{FILLER} cc by " * 3000, "x" * 5000, "cc cc by by", "ﬁ ＣＣ by",
]


def found(spark, texts):
    frame = spark.createDataFrame([(k, t, "clash", 0) for k, t in enumerate(texts)], "doc_id long, text string, labels string, row int")
    return {r["doc_id"]: r for r in licences.find_licences(frame).collect()}


def test_phrases_match_a_plain_search(spark):
    rows = found(spark, TEXTS)
    for k, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in licences.PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        want = (len(words), len(places), min((at for at, _ in places), default=None), max((at for at, _ in places), default=None), ",".join(sorted({label for _, label in places})))
        assert tuple(rows[k])[1:6] == want, text
        assert set(filter(None, want[4].split(","))) <= set(rows[k]["labels"].split(","))


@pytest.mark.parametrize(("label", "notice", "key"), licences.NOTICES)
def test_each_notice_is_found_within_a_text(spark, label, notice, key):
    rows = found(spark, [f"{FILLER}. {notice}. {FILLER}", FILLER, f"{FILLER} {' '.join(sorted(notice.split()))}"])
    assert label in rows[0]["labels"].split(",") and rows[0]["score"] == 1
    assert label not in rows[1]["labels"] and rows[1]["score"] == 0
    assert label not in rows[2]["labels"].split(",")  # the same words in another order


def test_a_notice_in_other_words_needs_its_key_phrase(spark):
    rows = found(spark, ["Distributed under the MIT license, see below.", "Released under the terms of MIT, a license.", FILLER])
    assert (rows[0]["labels"], rows[1]["labels"]) == ("mit", "")
    assert 0.5 <= rows[0]["score"] < 1


def test_empty_tables_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "cc by"), (1, "cc by"), (1, "cc by"), (None, None)], "doc_id long, text string")
    assert licences.find_licences(frame.where("false")).count() == 0
    assert sorted(r["labels"] for r in licences.find_licences(frame).collect()) == ["", "cc-by", "cc-by", "cc-by"]
