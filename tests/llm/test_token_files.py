import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwatch.llm.byte_tokens import ByteTokenizer, vocabulary_file
from dockwatch.llm.token_files import RisingNumbers, read_token_files, write_token_files
from dockwatch.session import fresh_dir

TEXTS = ["", "Two  words", " \n a\n\n b ", "it's I'LL 'll\x1cz \x85 q", "été, 中文 ½² ́x", "<|endoftext|> a", "word " * 900, "a\x00b", "  no　break"]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file("byte_bpe_50k.json")


@pytest.mark.parametrize("plain", [False, True])
def test_ids_are_those_of_the_tokenizer_itself(vocabulary, plain):
    own, reference = ByteTokenizer(vocabulary, plain), Tokenizer.from_buffer(vocabulary)
    reference.encode_special_tokens = plain
    rng = np.random.default_rng(1)
    texts = TEXTS + ["".join(rng.choice(list(" \n\t'sla1.,é中\x85　́"), 25)) for _ in range(3000)]
    ids = [np.frombuffer(x, np.uint32).tolist() for x in own.encode([text.encode() for text in texts])]
    assert ids == [reference.encode(text, add_special_tokens=False).ids for text in texts]
    names = own.token_bytes()
    assert all(b"".join(map(names.__getitem__, x)) == text.encode() for x, text in zip(ids, texts))


@pytest.mark.parametrize("numbers", [[], [0], [0, 0, 0], [7] * 700, list(range(3000)), [0, 2 ** 64 - 1], sorted(int(x) ** 3 for x in np.random.default_rng(2).integers(0, 2 ** 20, 2000))])
def test_rising_numbers_come_back_from_any_place(numbers):
    packed = RisingNumbers(RisingNumbers.pack(np.array(numbers, np.uint64)))
    assert packed.select(0, len(numbers)).tolist() == numbers
    for first, last in [(0, 1), (255, 257), (256, 600), (len(numbers) - 1, len(numbers))]:
        if 0 <= first < last <= len(numbers):
            assert packed.select(first, last).tolist() == numbers[first:last]


def test_ends_take_a_few_bits_each():
    ends = np.cumsum(np.random.default_rng(3).integers(1, 1000, 100_000))
    assert len(RisingNumbers.pack(ends)) * 8 < 12 * len(ends)


def test_files_give_back_every_document_in_order(spark, vocabulary):
    rows = [(i * 10 ** 14 - 5 * 10 ** 15, TEXTS[i % len(TEXTS)], "x") for i in range(100)] + [(None, "no id", ""), (None, None, ""), (7, None, ""), (7, "twice", ""), (7, "twice", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    folder = fresh_dir(spark, "token-files")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    write_token_files(docs, folder, vocabulary, file_tokens=1500)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert spark.read.parquet(f"{folder}/files").count() > 4
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    reference = Tokenizer.from_buffer(vocabulary)
    expected = sorted((r[0] is not None, r[0] or 0, reference.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert [r.doc_id for r in found] == sorted([r[0] for r in rows], key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]


def test_no_documents_give_no_rows(spark, vocabulary):
    folder = fresh_dir(spark, "token-files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, vocabulary)
    assert read_token_files(spark, folder).select(F.crc32("ids")).collect() == []
