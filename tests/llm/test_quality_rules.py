import random
import re

import pytest
from pyspark.sql import functions as F

from dockwatch.llm.quality_rules import Condition, holds, learn_rules, text_statistics, verdict

WORD = re.compile(r"[^ \t-\r]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "\x0b#a|\f<b>\r\n é 𝒳\x1c\n é 𝒳\x1c\n", "a\n a\na\n\n"]
    texts += [rng.choice([" ", "\n", " \t"]).join(rng.choice("a b c## dé !".split()) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_statistics(docs).collect()}
    assert found == {i: counted(t) for i, t in enumerate(texts)}


def test_learns_two_rules_and_leaves_good_rows_alone(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        a, b, c = rng.random(), rng.random(), rng.random()
        rows.append((i, a, b, c, a > 0.8 or (b < 0.2 and c > 0.5)))
    rows += [(None, None, 0.5, 0.5, True), (7, 0.1, 0.9, 0.1, None)]
    labelled = spark.createDataFrame(rows, "doc_id long, a double, b double, c double, bad boolean")
    rules = learn_rules(labelled, ["a", "b", "c"])
    assert 2 <= len(rules) <= 8 and {x.feature for rule in rules for x in rule} == {"a", "b", "c"}
    judged = labelled.dropna().select("bad", verdict(rules).isNotNull().alias("out"))
    counts = {(r.bad, r.out): r["count"] for r in judged.groupBy("bad", "out").count().collect()}
    assert counts[True, True] > 0.9 * (counts[True, True] + counts.get((True, False), 0))
    assert counts.get((False, True), 0) < 0.05 * counts[False, False]


def test_first_rule_that_holds_decides(spark):
    rows = spark.range(6).select(F.col("id").cast("double").alias("x"))
    rules = [(Condition("x", True, 3.0),), (Condition("x", True, 1.0), Condition("x", False, 4.0))]
    assert [r.v for r in rows.select(verdict(rules).alias("v")).collect()] == [None, None, 2, 2, 1, 1]
    assert rows.where(holds(())).count() == 6


@pytest.mark.parametrize("bad", [True, False, None])
def test_one_kind_of_label_gives_no_rule(spark, bad):
    labelled = spark.createDataFrame([(i, float(i), bad) for i in range(50)], "doc_id long, x double, bad boolean")
    assert learn_rules(labelled, ["x"]) == []
    assert learn_rules(labelled.limit(0), ["x"]) == []
