import random

from dockwatch.llm.repeated_bytes import remove_repeated_bytes


def expected(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - length + 1):
            piece = data[s:s + length]
            if piece in seen:
                gone.update(range(s, s + length))
            seen.add(piece)
        spans = sum(p - 1 not in gone for p in gone)
        out[i] = (len(data), len(gone), spans, bytes(b for p, b in enumerate(data) if p not in gone))
    return out


def found(spark, rows, length, **more):
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, kept binary")
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, length, **more).collect()}


def test_equals_brute_force_over_many_batches(spark):
    rng = random.Random(3)
    pool = ["".join(rng.choice("abé \n") for _ in range(rng.randint(5, 300))) for _ in range(15)] + ["z" * 250, "xy" * 90]
    rows = []
    for i in range(120):
        rows.append((i * 3 - 50, "".join(rng.choice(pool) if rng.random() < .7 else str(rng.random()) for _ in range(rng.randint(0, 5)))))
    rows += [(900, None), (901, ""), (902, rows[5][1]), (903, rows[5][1]), (904, "q" * 100), (905, "q" * 99), (906, "q" * 101)]
    for length in (20, 100):
        assert found(spark, rows, length, batch_bytes=3000) == expected(rows, length)


def test_one_line_in_a_third_of_all_documents(spark):
    line = "This line is made up and stands in very many documents, each time between other words than before; it is long."
    rows = [(i, f"{i * 7919:06d}" * 9 + line * (i % 3 == 0) + f"{i * 104729:07d}" * 9) for i in range(500)]
    assert found(spark, rows, 100, batch_bytes=4000) == expected(rows, 100)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
