"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of one table holds a bit per language, so a lookup answers for all languages at once:
the slots of an n-gram, combined with AND, name the languages that contain it. A text's hits are
counted by language, corrected for the hits that a filter as full as this one gives by chance,
and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionlake.llm.tables import free_name

NGRAM = 4
SLOT_BITS = 21
#: Odd multipliers, one for each lookup of an n-gram.
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class Filters(NamedTuple):
    """languages[i] has bit i % 64 of words[:, i // 64]; chance[i] is its share of false hits."""

    languages: list[str]
    words: np.ndarray
    chance: np.ndarray


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray | None:
    """Hashes of a text's n-grams in lower case; None if it has no letter.

    Everything between two words counts as one blank. An n-gram ends early at the first blank
    after its first character, so none spans two words.
    """
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[code]
    if not is_letter.any():
        return None
    code = np.concatenate(([0], np.where(is_letter, code, 0), [0])).astype(np.uint64)
    code = code[np.concatenate(([True], (code[1:] != 0) | (code[:-1] != 0)))]
    code = np.concatenate((code, np.zeros(NGRAM - 1, np.uint64)))
    grams = np.zeros(len(code) - NGRAM + 1, np.uint64)
    open_ = np.ones(len(grams), bool)
    for k in range(NGRAM):
        part = code[k : k + len(grams)]
        grams = grams * np.uint64(0x100000001B3) + np.where(open_, part, 0) + np.uint64(1)
        if k:
            open_ &= part != 0
    holds_letter = (code[: len(grams)] != 0) | (code[1 : len(grams) + 1] != 0)
    return grams[holds_letter]


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The table slots of each n-gram, one array per probe."""
    return [(grams * np.uint64(p)) >> np.uint64(64 - SLOT_BITS) for p in PROBES]


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) batches to (lang, gram, n), one row per n-gram and language of a batch."""
    for batch in batches:
        rows = batch.to_pandas()
        for lang, texts in rows.groupby("lang")["text"]:
            found = [g for g in map(ngrams, texts) if g is not None]
            if found:
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram)), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )


def fit_filters(
    labelled: DataFrame, documents_per_language: int = 4000, ngrams_per_language: int = 50_000, least_part: float = 0.25
) -> Filters:
    """Learn filters from rows with text and lang.

    Takes about ``documents_per_language`` whole documents of each language, chosen by hash. A
    language contains an n-gram if it uses it at least ``least_part`` as often as the language
    that uses it most, so that foreign passages don't blur the filters; the
    ``ngrams_per_language`` most frequent of these are kept, which bounds what the driver sees.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return Filters([], np.zeros((1 << SLOT_BITS, 1), np.uint64), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, documents_per_language / sizes[lang])])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    counts = sample.select("lang", "text").mapInArrow(count_ngrams, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_lang = counts.groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rate = {x: F.coalesce(F.col("n")[x], F.lit(0)) / F.lit(totals.get(x, 1)) for x in languages}
    most = F.greatest(*rate.values(), F.lit(0.0))
    words = np.zeros((1 << SLOT_BITS, (len(languages) + 63) // 64), np.uint64)
    chance = np.zeros(len(languages))
    by_lang = by_lang.persist()
    for i, lang in enumerate(languages):
        own = by_lang.where((F.col("n")[lang] > 1) & (rate[lang] >= least_part * most))
        top = own.orderBy(F.col("n")[lang].desc(), "gram").limit(ngrams_per_language).select("gram").toPandas()
        bit = np.uint64(1 << i % 64)
        for slot in slots(top["gram"].to_numpy(np.int64).view(np.uint64)):
            words[slot, i // 64] |= bit
        chance[i] = ((words[:, i // 64] & bit) != 0).mean() ** len(PROBES)
    by_lang.unpersist()
    return Filters(languages, words, chance)


def predict(filters: Filters, text: str | None) -> tuple[str, float]:
    """(language, score) of one text: ``und`` and 0 without letters.

    The score is the winner's part of all languages' corrected shares. Texts without a known
    n-gram get the language with most training documents and score 0.
    """
    grams = ngrams(text)
    if grams is None or not filters.languages:
        return "und", 0.0
    hits = None
    for slot in slots(grams):
        found = filters.words[slot]
        hits = found if hits is None else hits & found
    counts = np.array([
        np.count_nonzero(hits[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(filters.languages))
    ])
    share = np.maximum(0, (counts / len(grams) - filters.chance) / (1 - filters.chance))
    best = int(share.argmax())
    return filters.languages[best], float(share[best] / share.sum()) if share[best] else 0.0


def identify(docs: DataFrame, filters: Filters) -> DataFrame:
    """``docs`` with a struct column ``language``: lang_pred and score.

    Needs text; other columns pass through, and one named language gives the new column a leading
    underscore (it is the last one). The filters, at most 16 MB for 64 languages, are broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(shared.value, t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn(free_name(docs, "language"), guess("text"))
