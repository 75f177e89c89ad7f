import random

import numpy as np

from dockwatch.llm.language_id import BUCKETS, LanguageModel, ngrams, predict, train

SOUNDS = {"aa": "the and ing wh er th".split(), "bb": "ció de ñ os la que".split(), "cc": "и но ст ра во".split()}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_sparsity_and_scores(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, lang, rng.randint(1, 40)), lang) for i in range(600) for lang in [rng.choice(list(SOUNDS))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs.where("doc_id % 3 > 0"), rows_per_language=80)
    assert model.languages == sorted(SOUNDS) and 0 < (model.weights != 0).mean() < 0.05
    found = predict(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(1 / 3 <= r.score <= 1 for r in found)


def test_texts_without_letters_and_clashing_columns(spark):
    rows = [(1, None, "x", 9), (2, "", "x", 9), (3, "12 %% 5!", "x", 9), (4, "Wort", None, 9), (4, "Wort", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score int")
    model = LanguageModel(["de", "en"], np.ones(BUCKETS), np.ones((BUCKETS, 2)) * [1, 0])
    found = predict(docs, model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [(r.lang_pred, r.score > 0.5) for r in found.collect()] == [("und", False)] * 3 + [("de", True)] * 2


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en"), (3, "5", "en")], "doc_id long, text string, lang string")
    model = train(docs)
    assert model.languages == [] and {r.lang_pred for r in predict(docs, model).collect()} == {"und"}
    assert train(docs.limit(0)).languages == []


def test_case_digits_and_spacing_do_not_count():
    for a, b in (("Ab  c", "aB c"), ("ab 12 c!", "ab c"), ("\nab\tc", "ab c")):
        assert all((x == y).all() for x, y in zip(ngrams(a), ngrams(b)))
