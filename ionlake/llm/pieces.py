"""SentencePiece encoding through a table of distinct marked words, and decoding.

SentencePiece turns spaces into markers. If no piece of a model has a marker after another
character, no merge crosses the start of a marked word, and a text's ids are the ids of its
marked words one after the other. Each task therefore segments every distinct marked word once,
keeps the result in a table and joins the ids back by position. Models with pieces that do cross
words, or that change characters first, get whole texts instead.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

MARK = "▁"
#: A task's table starts anew beyond this many entries, which bounds its memory, not its results.
TABLE_SIZE = 200_000
#: Rows of a batch that are sent on together, which keeps the memory for ids small.
STEP = 500


class WordTable:
    """Ids of texts from one model, with the ids of marked words kept for the next text."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        probe = "a  ﬁ　Ａ b "
        self.by_word = self.library.normalize(probe) == MARK + probe.replace(" ", MARK) and not any(
            re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces
        )
        self.ids: dict[str, bytes] = {}  # as 32-bit integers

    def marked_words(self, text: str) -> list[str]:
        """A text cut before every run of markers, each part without its first marker."""
        if MARK in text or "  " in text or text[:1] == " " or text[-1:] == " ":
            marked = MARK + text.replace(" ", MARK)
            return [part[1:] for part in re.findall(f"{MARK}+[^{MARK}]*", marked)]
        return text.split(" ")

    def encode(self, text: str | None) -> np.ndarray:
        """The library's ids of a text; none for None or an empty text."""
        if not text:
            return np.empty(0, np.int32)
        if not self.by_word:
            return np.array(self.library.encode(text), np.int32)
        words = self.marked_words(text)
        new = set(words).difference(self.ids)
        if new:
            if len(self.ids) + len(new) > TABLE_SIZE:
                self.ids.clear()
                new = set(words)
            new = list(new)
            self.ids.update((word, array("i", ids).tobytes()) for word, ids in zip(new, self.library.encode(new, num_threads=1)))
            if "" in new:  # a marker alone, which the library does not add to an empty text
                self.ids[""] = array("i", [self.library.piece_to_id(MARK)]).tobytes()
        return np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32)


def steps(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows, STEP at a time."""
    for batch in batches:
        for k in range(0, len(batch), STEP):
            yield batch.iloc[k : k + STEP]


def piece_functions(spark: SparkSession, model_file: str):
    """(encode, decode, round_trip) for the model in a file that the Spark driver can read.

    encode maps a text column to an array of ids, without begin or end ids, and NULL to an empty
    array; decode maps such an array back to text, and NULL to an empty text. round_trip does both
    in one pass and gives a struct of ids and decoded. The model itself (well under a megabyte for
    common vocabularies) is sent to the executors.
    """
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(model.value)  # for one task, so that idle workers keep no memory
        for batch in steps(texts):
            yield pd.Series([table.encode(t) for t in batch], dtype=object)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in steps(ids):
            yield pd.Series([library.decode(i.tolist()) if i is not None and len(i) else "" for i in batch], dtype=object)

    @F.pandas_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))
    def round_trip(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model.value)
        for batch in steps(texts):
            ids = [table.encode(t) for t in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [table.library.decode(i.tolist()) if len(i) else "" for i in ids]})

    return encode, decode, round_trip


def ids_digest(ids: Column) -> Column:
    """SHA-256 of decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256)
