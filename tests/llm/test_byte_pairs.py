import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ionlake.llm.byte_pairs import PATTERN, BytePairs, PerfectHash, byte_pair_functions, ids_digest, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as f:
        return read_ranks(f.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder(ranks):
    return BytePairs(ranks)


def test_perfect_hash_fills_every_slot_and_knows_strangers():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    table = PerfectHash(keys[:4000])
    assert sorted(table.place.tolist()) == list(range(4000))
    assert table.find(keys).tolist() == [*range(4000), *[-1] * 1000]
    assert PerfectHash(keys[:1]).find(keys[:2]).tolist() == [0, -1]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("the ingsr'é\n\t1①　 !"), max_size=40) | st.text(max_size=30), min_size=1, max_size=4))
def test_ids_equal_the_library(coder, library, texts):
    found = coder.encode(texts)
    assert [f.tolist() for f in found] == [library.encode_ordinary(t) for t in texts]
    assert [coder.decode(f) for f in found] == [t.encode() for t in texts]


def test_characters_newer_than_most_unicode_tables(coder, library):
    text = "word \U0003347a\U0003347b x"
    assert coder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_the_table_of_joined_pieces_can_start_anew(coder, library, monkeypatch):
    monkeypatch.setattr("ionlake.llm.byte_pairs.TABLE_SIZE", 3)
    for text in ("zxqv qqqx vvbn", "zxqv wwxx", "ppqq zxqv"):
        assert coder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_columns_and_round_trip(spark, make_docs, library):
    texts = [None, "", " ", "x" * 50_000, "ab cd" * 300_000, "some  words\nand 12 more", "some  words\nand 12 more"]
    encode, decode, round_trip = byte_pair_functions(spark, RANKS)
    rows = make_docs(list(enumerate(texts))).withColumn("ids", encode("text"))
    rows = rows.select("text", "ids", decode("ids").alias("back"), round_trip("text").alias("both"), ids_digest(rows["ids"]).alias("digest"))
    for r in rows.collect():
        ids = library.encode_ordinary(r["text"] or "")
        assert r["ids"] == ids == r["both"]["ids"]
        assert bytes(r["back"]) == (r["text"] or "").encode() == bytes(r["both"]["decoded"])
        assert r["digest"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert make_docs([]).select(round_trip("text")).collect() == []
