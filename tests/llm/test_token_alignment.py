from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockwatch.llm.byte_tokens import ByteTokenizer, vocabulary_file
from dockwatch.llm.token_alignment import align_tokens, rated_links
from dockwatch.session import materialize

TEXTS = [None, "", "A plain text, with words.", "été à l'œuvre — 中文 ½", "two  spaces", " first space", "<s> and <|endoftext|> are text", "tab\tand\nline", "ﬁ ligature", "▁ mark",
         "emoji 🚲🚲 end", "x" * 40, "the the the", "naïve NAÏVE", "trailing ", "a", "word " * 300 + "end", "a plain text, with other words"]


@pytest.fixture(scope="module")
def vocabularies():
    return vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")


def cuts(names, ids):
    """Byte offsets at which tokens end."""
    at, out = 0, []
    for i in ids:
        at += len(names[i])
        out.append(at)
    return out


def aligned_by_hand(texts, vocabularies):
    a, b = Tokenizer.from_buffer(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    a.encode_special_tokens = True
    names_a = ByteTokenizer(vocabularies[0]).token_bytes()
    names_b = [bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
    rows, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        if not text or not b"".join(names_a[i] for i in ids_a) == b"".join(names_b[i] for i in ids_b) == f" {text}".encode():
            ids_a = ids_b = []
        ends_a, ends_b = cuts(names_a, ids_a), cuts(names_b, ids_b)
        links = [(i, j) for i, x in zip(ids_a, ends_a) for j, y in zip(ids_b, ends_b) if x == y]
        counts.update(links)
        groups, last = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, x in zip(ids, ends) if last < x <= end) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            last = end
        rows.append((len(ids_a), len(ids_b), groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, len(groups), len(links), ";".join(groups), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for n_a, n_b, groups, links in rows]


def test_groups_and_links_equal_those_found_by_comparing_all_ends(spark, vocabularies):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, links int").repartition(3)
    aligned = materialize(align_tokens(docs, *vocabularies))
    found = rated_links(aligned).orderBy("doc_id").select("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()
    expected = aligned_by_hand(TEXTS, vocabularies)
    assert list(map(tuple, found)) == expected
    assert sum(r[0] == 0 for r in expected) < 8


def test_no_texts_and_repeated_rows(spark, vocabularies):
    empty = materialize(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *vocabularies))
    assert rated_links(empty).collect() == []
    twice = materialize(align_tokens(spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id long, text string"), *vocabularies))
    rows = rated_links(twice).where(F.col("doc_id").isNull()).collect()
    assert [r.count_sum for r in rows] == [2 * rows[0].n_links] * 2
