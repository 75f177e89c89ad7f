import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from dockwatch.llm.packing import pack, pack_documents, plan_packing, token_pieces
from dockwatch.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, piece int, length long"


def sequences(rows):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
    return [[n for _, n in places] for places in held.values()]


def best_fit(lengths, limit):
    """Number of sequences when the longest pieces go first, each where it leaves least room."""
    left = []
    for n in sorted(lengths, reverse=True):
        room, k = min(((r, k) for k, r in enumerate(left) if r >= n), default=(limit, len(left)))
        left[k:k + 1] = [room - n]
    return len(left)


def test_pieces_hold_the_tokenizers_ids(spark):
    texts = ["Two  words", "ÉTÉ l'été don't 12,5!\n x y\x1cz é", "", None, " \n", "word " * 70, "<|endoftext|> a", "<|ENDOFTEXT|> B.", "ΑΣ ΑΣ.",
             "Word. word, WORD... 12,! a.b x!!? it's. 'll. é. İ. I\u0307 K, e\u0301."]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, piece long")
    definition = tokenizer_file()
    found = defaultdict(list)
    for r in sorted(token_pieces(docs, definition, max_tokens=16).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 16 * r.piece and r.length == len(r.ids) // 4 <= 16
        found[r.doc_id] += [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
    tokenizer = Tokenizer.from_str(definition)
    assert dict(found) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_piece_has_a_place_and_every_limit_holds(spark, rule):
    rng = random.Random(1)
    rows = [(i // 2, i % 2, rng.choice([1, 1, 7, rng.randint(1, 70), 70])) for i in range(1500)]
    limits = {"max_documents": 9, "max_attention": 5000} if rule == "dot" else {}
    packed = pack(spark.createDataFrame(rows, SCHEMA), 100, rule=rule, **limits)
    rows_out = packed.collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in rows_out) == sorted(rows)
    held = sequences(rows_out)
    assert all(sum(x) <= 100 for x in held)
    if rule == "dot":
        assert all(len(x) <= 9 and sum(n * n for n in x) <= 5000 for x in held)
    else:
        assert len(held) == best_fit([n for *_, n in rows], 100)


def test_documents_keep_to_all_limits(spark):
    docs = spark.createDataFrame([(i, "word " * (2500 if i < 3 else 20)) for i in range(40)], "doc_id long, text string")
    held = sequences(pack_documents(docs, tokenizer_file(), max_documents=5, max_attention=1_000_000).collect())
    assert all(len(x) <= 5 and sum(n * n for n in x) <= 1_000_000 for x in held)


def test_best_fit_prefers_the_fullest_sequence():
    # 60 and 70 open two sequences; 30 fits both and belongs with 70, 40 only with 60.
    assert len({tuple(x[3:4]) for x in plan_packing({70: 1, 60: 1, 40: 1, 30: 1}, 100, 100, 10_000).tolist()}) == 2


def test_no_piece_and_too_long_a_piece(spark):
    assert pack(spark.createDataFrame([], SCHEMA), 100).collect() == []
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 101)], SCHEMA), 100)


def test_repeated_rows_and_null_ids_keep_their_places(spark):
    rows = [(None, 0, 30)] * 4 + [(1, 0, 50)] * 3
    packed = pack(spark.createDataFrame(rows, SCHEMA), 100).collect()
    assert len(packed) == 7 and all(sum(x) <= 100 for x in sequences(packed))
