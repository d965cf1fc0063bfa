import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ionlake.llm.pieces import WordTable, ids_digest, piece_functions

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table():
    with open(MODEL, "rb") as f:
        return WordTable(f.read())


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.sampled_from("the an ▁é\n\t①　"), max_size=40) | st.text(max_size=30))
def test_ids_equal_the_library(table, text):
    assert table.by_word
    assert table.encode(text).tolist() == table.library.encode(text)


def test_the_table_can_start_anew(table, monkeypatch):
    monkeypatch.setattr("ionlake.llm.pieces.TABLE_SIZE", 3)
    for text in ("a b c d e", "b c x", "  y", "z "):
        assert table.encode(text).tolist() == table.library.encode(text)


def test_columns_and_round_trip(spark, make_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = [None, "", " ", "x" * 50_000, "some  words\nand ▁more", "some  words\nand ▁more"]
    encode, decode, round_trip = piece_functions(spark, MODEL)
    rows = make_docs(list(enumerate(texts))).withColumn("ids", encode("text"))
    assert rows.where(round_trip("text")["ids"] != F.col("ids")).count() == 0
    assert rows.where(round_trip("text")["decoded"] != decode("ids")).count() == 0
    for r in rows.select("text", "ids", ids_digest(F.col("ids")).alias("d"), decode("ids").alias("back")).collect():
        ids = library.encode(r["text"] or "")
        assert r["ids"] == ids and r["back"] == library.decode(ids)
        assert r["d"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
