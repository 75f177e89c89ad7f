import random
from collections import defaultdict

from pyspark.sql import functions as F

from dockwatch.llm.chat_windows import escape, format_windows, read_back, unescape

SCHEMA = "conv_id long, turn int, role string, text string, window string"

# All turns here are made up for the test; many imitate the template's control strings.
PIECES = ["### user: ", "</turn>", "\n", "\\", "####", "<", "/turn>", ":", "#", "é word ", "$1 ", "\\#", "plain text "]


def talks(rng, count):
    rows = []
    for i in range(count):
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(0, 9)
        for n, role in enumerate(roles):
            rows.append((i, n, role, "".join(rng.choices(PIECES, k=rng.randint(0, 60))), "x"))
    return rows


def test_escaping_is_reversible_and_hides_control_strings(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=12)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(r.t == r.u and "###" not in r.e and "</turn>" not in r.e for r in rows)


def test_round_trip_budget_and_targets(spark):
    rows = talks(random.Random(4), 60)
    rows += [(900, 0, None, None, None), (901, 0, "system", "alone", ""), (902, None, "a: b", "x", ""), (902, 1, "assistant", "y", ""), (902, 1, "assistant", "y", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    windows = format_windows(turns, budget=120, history=40)
    true, learned = defaultdict(list), defaultdict(list)
    for i, _, role, text, _ in rows:
        true[i].append((role or "", text or ""))
        learned[i] += [text] * (role == "assistant")
    read = {r.conv_id: r for r in read_back(windows).collect()}
    assert {i: [tuple(t) for t in r.turns] for i, r in read.items()} == dict(true)
    assert {i: r.learned for i, r in read.items()} == {i: learned[i] for i in true}
    several = 0
    for r in windows.collect():
        parts = r.text.split("</turn>\n")[:-1]
        pinned = true[r.conv_id][0][0] == "system"
        assert parts[0].startswith("### system: ") == pinned
        several += r.window > 0
        assert sum(-(-(len(p) + 8) // 4) for p in parts) <= 120 or len(parts) - r.repeated == 1 + (pinned and r.window == 0)
    assert several > 20


def test_empty_table(spark):
    assert read_back(format_windows(spark.createDataFrame([], SCHEMA))).collect() == []
