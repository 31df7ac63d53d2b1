"""Licence signatures on made-up texts."""

import re

import pytest

from linkrank.llm.licenses import PHRASE, outermost, plain_text, signatures, with_licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def labels(spark, text):
    row = with_licenses(spark.createDataFrame([(text,)], "text string"), {}).first()
    return {found.label for found in row.licenses}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Distributed under the GNU Lesser General Public License v2.1 or later.", {"lgpl-2.1"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
        ("The GNU Affero General Public License", {"agpl"}),
        ("SPDX-License-Identifier: GPL-2.0-only", {"gpl-2"}),
        ("Licensed under CC BY-NC-SA 4.0", {"cc-by-nc-sa"}),
        ("Code: Mozilla Public License 2.0; text: CC0 1.0", {"mpl-2", "cc0"}),
        ("Redistribution and use in source and binary forms, with or without\n modification, are permitted", {"bsd"}),
        ("BSD 3-Clause License", {"bsd-3"}),
        ("Sie kam mit der Lizenz zurück, and the apache flew on. A mit licensee left.", set()),
    ],
)
def test_labels(spark, text, expected):
    assert labels(spark, text) == expected


def test_phrases_equal_a_plain_search_whatever_surrounds_them(spark):
    texts = [
        "Released UNDER the MIT-License. apache license, Version 2.0! cc by nc cc_by_nc sa",
        "under the mit licenses; xunder the mit license; under the mit license",
        "É under\tthe\nmit license" * 3,
        "", "   ", None, "word " * 50_000 + "CC BY NC",
    ]
    texts = [*texts, texts[0]]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in with_licenses(rows, PHRASES).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words)
        assert sorted((x.first_word, x.label) for x in row.licenses if x.priority == PHRASE) == sorted(places)
        assert (row.license_score > 0) >= bool(places)


def test_contained_detections_give_way_to_equal_or_higher_priority_only():
    outer, inner, higher = (0, 50, 3, "outer"), (10, 20, 3, "inner"), (10, 20, 1, "higher")
    assert outermost([inner, outer]) == [outer]
    assert outermost([outer, inner, higher]) == [outer, higher]
    assert outermost([(0, 20, 2, "left"), (10, 30, 2, "right")]) == [(0, 20, 2, "left"), (10, 30, 2, "right")]


def test_every_rule_needs_its_keyword():
    rules = signatures()
    assert len(rules) > 200
    for rule in rules:
        assert plain_text(rule.keyword).strip() == rule.keyword.strip()


def test_empty_table(spark):
    assert with_licenses(spark.createDataFrame([], "text string"), PHRASES).collect() == []
