"""Byte-pair encoding against the tiktoken library, and back to the text."""

import random

import pyarrow as pa
import pytest
import tiktoken

from tankline.llm import byte_pairs
from tankline.llm.byte_pairs import SPLIT, BytePairs


@pytest.fixture(scope="module")
def own():
    return BytePairs.from_file(byte_pairs.default_ranks())


@pytest.fixture(scope="module")
def library(own):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    letters = "aaaabcdeéßñж中文字 \n\t\r'’.,!?0123456789-_/ 　🙂́" + "ABC"
    texts = ["", " ", "\n\n  x", "a   b  ", "it's WE'LL don't", "x" * 3000, "ab" * 2000, " " * 500 + "a", "<|endoftext|>"]
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 300))) for _ in range(400)]


def ids_of(own, texts):
    ids, ends = own.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip([0, *ends], ends)]


def test_same_ids_as_the_library(own, library):
    texts = odd_texts()
    assert ids_of(own, texts) == [library.encode_ordinary(t) for t in texts]


def test_long_texts_are_cut_only_between_words(own, library):
    texts = odd_texts()
    text = " ".join(texts)
    assert [t for p in own._pieces(text, 50) for t in own.split.findall(p)] == own.split.findall(text)
    assert "".join(own._pieces(text, 50)) == text


def test_lower_ranks_that_come_up_late_go_first():
    """In a vocabulary that no training would make, a merge can give rise to one of lower rank."""
    ranks = {bytes([b]): b + 10 for b in range(256)} | {b"abc": 0, b"ab": 300, b"cab": 2, b"ca": 301, b"abcab": 1}
    library = tiktoken.Encoding("made up", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    own, rng = BytePairs(ranks), random.Random(1)
    texts = ["".join(rng.choice("abc") for _ in range(rng.randrange(2, 30))) for _ in range(500)]
    assert ids_of(own, texts) == [library.encode_ordinary(t) for t in texts]


def test_forgetting_words_changes_nothing(own, library):
    small = BytePairs(own.ranks, most_words=5)
    texts = odd_texts()[:60]
    assert ids_of(small, texts) == [library.encode_ordinary(t) for t in texts]


def test_round_trip_of_rows(spark, library):
    """NULL and empty texts, repeated rows, NULL ids and columns named like the results."""
    texts = [None, "", *odd_texts()[1:40]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "again", "x"), (5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(3)
    encoded = byte_pairs.encode_texts(docs)
    assert sorted(map(repr, encoded.collect())) == sorted(
        f"Row(doc_id={i}, ids={library.encode_ordinary(t or '')})" for i, t, _ in rows)
    decoded = byte_pairs.decode_ids(encoded).collect()
    assert sorted((r["doc_id"] or -1, bytes(r["decoded"])) for r in decoded) == sorted((i or -1, (t or "").encode()) for i, t, _ in rows)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0))).count() == 0
