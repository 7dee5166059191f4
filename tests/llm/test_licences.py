"""Licence detection on wordings that training doesn't hold."""

import textwrap

import pytest

from stockpulse.llm import licence_texts, licenses


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_licence_model(spark)


def families(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[n.family for n in row.notices] for row in sorted(licenses.find_licences(docs, model).collect())]


def test_families_in_new_sentences(spark, model):
    """Precision and recall over every name in sentences of which none is trained on."""
    sentences = ("We publish this software under the {}, as we did before.", "Our data set may be used by anyone under the terms of the {}.", "See LICENSE: this tool is {} licensed.")
    cases = [(family, s.format(name)) for family, names in licence_texts.NAMES.items() for name in names for s in sentences]
    found = families(spark, model, [text for _, text in cases])
    named = [(family, got[0], text) for (family, text), got in zip(cases, found) if got and got[0] != licenses.UNKNOWN]
    wrong = [case for case in named if case[0] != case[1]]
    missed = [text for (family, text), got in zip(cases, found) if family not in got]
    assert len(wrong) <= 0.02 * len(named), wrong
    assert len(missed) <= 0.1 * len(cases), missed


def test_whole_texts_wrapped_in_comments(spark, model):
    """Every family's paragraphs as a source file holds them: wrapped, behind comment marks."""
    texts = []
    for paragraphs in licence_texts.PARAGRAPHS.values():
        lines = "\n\n".join(textwrap.fill(p, 60) for p in paragraphs).split("\n")
        texts.append("/*\n" + "\n".join(f" * {line}".rstrip() for line in lines) + "\n */\nint main() { return 0; }\n")
    assert [set(found) for found in families(spark, model, texts)] == [{family} for family in licence_texts.PARAGRAPHS]


def test_unfamiliar_licences_are_unknown(spark, model):
    # made up for the test
    texts = ["Licensed under the Pelican Weights License.", "This work is released under the Granite Source License, Version 7.", "Distributed under the terms of the Studio Asset License."]
    assert families(spark, model, texts) == [["unknown"]] * 3


def test_other_uses_of_the_words(spark, model):
    texts = ["His fishing license expires in June.", "The ministry revoked the license of the mine.", "The pilot has a license for small aircraft.", "Redistribution of wealth was her theme.",
             "A gnu crossed the river.", None, "", "\n\n \n", "word " * 300_000 + "\nThe end."]
    assert families(spark, model, texts) == [[]] * len(texts)


def test_notice_at_the_end_of_a_very_long_text(spark, model):
    assert families(spark, model, ["Some words of a long story.\n" * 100_000 + "Released under the MIT\nLicense."]) == [["MIT"]]


def test_odd_tables(spark, model):
    """No rows; repeated rows; columns named like those the search uses."""
    schema = "doc_id long, text string, words string, family int, row string, notices int"
    assert licenses.find_licences(spark.createDataFrame([], schema), model).collect() == []
    row = (None, "Licensed under the Apache License, Version 2.0.", "a", 1, "b", 2)
    found = licenses.find_licences(spark.createDataFrame([row, row], schema), model).collect()
    assert [(r.doc_id, [n.family for n in r.notices]) for r in found] == [(None, ["Apache-2.0"])] * 2
