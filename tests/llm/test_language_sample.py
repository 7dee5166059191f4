"""What the language classifiers learn from; the texts are made up."""

import random

import pytest

from stockpulse.llm import language

WORDS = {"a": "ba be bi bo bu", "c": "ka ke ki ko ku", "d": "zul zal zil"}


def text(lang, seed, n=30):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS[lang].split()) for _ in range(n))


def test_long_texts_teach_a_language(spark):
    rows = [(text(lang, i), lang) for lang in "ac" for i in range(30)] + [(text("d", i, 9000), "d") for i in range(3)]
    model = language.train_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["a", "c", "d"] and language.identify(text("d", 99).encode(), model)[0] == "d"


def test_sample_depends_on_neither_layout_nor_copies(spark):
    rows = [(text(lang, i), lang) for lang in "ac" for i in range(300)]
    plain = spark.createDataFrame(rows, "text string, lang string")
    copied = spark.createDataFrame(rows[::-1] + rows[:1] * 500, "text string, lang string").repartition(7)
    one, other = (language.train_model(df, per_language=40) for df in (plain, copied))
    assert (one.weights == other.weights).all() and (one.trust == other.trust).all()


@pytest.mark.parametrize("letterless", ["½ ²", "12 ٣", "_ 。", ""])
def test_texts_without_letters_are_undetermined(letterless):
    model = language.fit([text("a", 1).encode(), text("c", 1).encode()], ["a", "c"])
    assert language.identify(letterless.encode(), model) == (language.UNDETERMINED, 0.0, False)
    assert language.identify("ж".encode(), model)[0] != language.UNDETERMINED
