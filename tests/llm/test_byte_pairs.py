"""Token ids against the vocabulary's own library, and exact round trips."""

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from railtally.llm import byte_pairs
from railtally.llm.byte_pairs import PATTERN, RANKS, decoded, encode, read_ranks

# Invented texts, odd ones among them.
TEXTS = [None, "", " ", "one", "one", "It's  we'LL \n\n\t end  ", " x y\x1cz\x85", "中文 🙂🙂 ½ ١٢٣", "<|endoftext|>!!!???",
         "a" * 70_000, " " * 5000 + "b", "word word, " * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, path, library):
    # Two rows are stored twice, and the extra columns have names that the operator uses itself.
    rows = [(k, text, 1, "x") for k, text in enumerate(TEXTS)]
    documents = spark.createDataFrame([*rows, *rows[3:5]], "doc_id bigint, text string, block int, `ids` string").repartition(3)
    encoded = encode(spark, documents, path)
    got = encoded.withColumn("text", decoded(spark, F.col("ids"), path)).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(TEXTS)), 3, 4])
    for row in got:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert row.text == text.encode()


def test_long_texts_are_split_as_if_whole(monkeypatch):
    import regex
    monkeypatch.setattr(byte_pairs, "STRETCH", 3)
    split = regex.compile(PATTERN)
    for text in filter(None, TEXTS[:9]):
        assert sum(byte_pairs.pre_tokens(text, split), []) == split.findall(text)


def test_no_documents_and_no_ids(spark, path):
    assert encode(spark, spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0
    ids = spark.createDataFrame([(None,), ([],), ([72],), (None,)], "ids array<int>").coalesce(1)
    assert [r[0] for r in ids.select(decoded(spark, F.col("ids"), path)).collect()] == [None, b"", bytes(read_token(path, 72)), None]


def read_token(path, rank):
    return next(token for token, number in read_ranks(path).items() if number == rank)
