import random
import re

from dockwatch.llm.shared_passages import remove_shared_passages

WORD = re.compile(r"[^ \t-\r]+")


def expected(rows, window):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s:s + window]), i)
    out = {}
    for i, w in words.items():
        gone = {p for s in range(len(w) - window + 1) if first[tuple(w[s:s + window])] < i for p in range(s, s + window)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def found(spark, rows, window, **more):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_shared_passages(docs, window, **more).collect()}


def test_equals_brute_force_over_many_batches(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choice("ab cd efg hé ij".split()) for _ in range(rng.randint(3, 40))) for _ in range(12)]
    rows = []
    for i in range(150):
        text = rng.choice([" ", "\n", "\t "]).join(rng.choice(pool) if rng.random() < .6 else f"w{rng.random()}" for _ in range(rng.randint(0, 6)))
        rows.append((i * 7 - 100, text))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, rows[3][1]), (2004, rows[3][1])]
    for window in (4, 13):
        assert found(spark, rows, window, batch_bytes=2000) == expected(rows, window)


def test_one_passage_in_a_third_of_all_documents(spark):
    passage = " ".join(f"p{k}" for k in range(30))
    rows = [(i, f"u{i} " + passage * (i % 3 == 0) + f" v{i}") for i in range(600)]
    assert found(spark, rows, 13, batch_bytes=3000) == expected(rows, 13)


def test_repeats_inside_one_document_and_shared_ids_stay(spark):
    text = " ".join(["a b c d e"] * 8)
    docs = spark.createDataFrame([(1, text), (2, "x"), (2, "x y z " * 9), (2, "x y z " * 9)], "doc_id long, text string")
    assert remove_shared_passages(docs).agg({"n_removed": "sum"}).first()[0] == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_shared_passages(docs).collect() == []
