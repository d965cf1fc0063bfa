"""Quality rules for documents and for the hosts they come from.

Each text is measured once. Two rules reject a document whatever its host: too few words, and too many
words in repeated runs. For the other two, symbols and repeated lines, the host decides how much is too
much: failures are counted by host, and a host on which they are more frequent than elsewhere gets
stricter limits. A host whose documents mostly fail a rule loses all of them. Small hosts are judged
carefully: their failure rates are shrunk towards the rate of all hosts by a beta prior fitted to the
hosts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ionlake.llm.tables import free_name, group_key
from ionlake.session import saved

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words inside any run of ``window`` words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    last = dict(zip(words, range(len(words))))
    code = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    run = code
    for k in range(1, window):
        _, run = np.unique(run[: len(code) - k] * len(code) + code[k:], return_inverse=True)
    starts = np.flatnonzero(np.bincount(run)[run] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measures(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; all 0 for None."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, WHITE_SPACE)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """MEASURES of each text."""
    for batch in texts:
        yield pd.DataFrame(map(measures, batch), columns=MEASURES, dtype="int64")


#: Rules that hold everywhere, and those whose limits depend on the host.
BASE_RULES = ["too_short", "repetitive"]
HOST_RULES = ["symbols", "repeated_lines"]
#: A host's limits are divided by its failure rate over that of all hosts, but by no more than this.
STRICTEST = 3.0


def failures(m: Column, strictness: dict[str, Column] | None = None) -> dict[str, Column]:
    """The rules, by name: whether a document with these measures fails, on a host with this strictness."""
    by = {r: F.lit(1.0) for r in HOST_RULES} | (strictness or {})
    return {
        "too_short": m["n_words"] < 10,
        "repetitive": 100 * m["n_repeat_words"] > 20 * m["n_words"],
        "symbols": 10 * m["n_symbols"] * by["symbols"] > m["word_chars"],
        "repeated_lines": 10 * m["n_dup_lines"] * by["repeated_lines"] > 3 * m["n_lines"],
    }


def prior_strength(mean: float, spread: float, inverse: float) -> float:
    """How many documents a beta prior is worth.

    ``mean`` and ``spread`` (variance) are those of the rates of all groups, ``inverse`` is the
    mean of one over their sizes. Groups that differ no more than chance allows share one rate.
    """
    noise = mean * (1 - mean)
    between = spread - noise * inverse
    return min(max(noise / between - 1, 1.0), 1e4) if between > 0 else 1e4


def host_rates(failed: DataFrame, rules: list[str]) -> DataFrame:
    """Shrunken failure rates by host.

    ``failed`` has host_key and a boolean column for each rule. Returns one row per host: host_key,
    n_docs and, for each rule, its rate: (failures + a) / (documents + a + b), with a and b from
    the mean and the spread of the rates over hosts; and, as <rule>_excess, that rate over the mean.
    """
    hosts = saved(
        failed.groupBy("host_key").agg(
            F.count("*").alias("n_docs"), *[F.count_if(F.col(r)).alias(r) for r in rules]
        ),
        "host-failures",
    )
    n = F.col("n_docs")
    p = hosts.agg(
        *[(F.sum(r) / F.sum(n)).alias(f"{r}_mean") for r in rules],
        *[F.var_pop(F.col(r) / n).alias(f"{r}_var") for r in rules],
        F.avg(1 / n).alias("inverse"),
    ).first()

    def shrunk(rule: str) -> list[Column]:
        mean = p[f"{rule}_mean"] or 0.0
        strength = prior_strength(mean, p[f"{rule}_var"] or 0.0, p["inverse"] or 0.0)
        rate = (F.col(rule) + mean * strength) / (n + strength)
        return [rate.alias(rule), (rate / mean if mean else F.lit(1.0)).alias(f"{rule}_excess")]

    return hosts.select("host_key", "n_docs", *[c for r in rules for c in shrunk(r)])


def judge(docs: DataFrame, host: str = "source", worst_rate: float = 0.5, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, base_failed, host_failed and kept.

    base_failed tells of BASE_RULES alone. A document is kept if it passes these, passes HOST_RULES at
    the limits of its host, and no rule has a shrunken failure rate above ``worst_rate`` there. Needs
    text and the host column; others pass through, and one named quality gives the new column a leading
    underscore (it is the last one). Columns named in ``drop``, such as a text that is not needed any
    more, are left out. The measured table is saved, so it is measured once. A NULL text has no words and
    fails. Documents without a host form a host of their own. Equal rows are judged alike, each on its
    own; an empty table gives an empty result.
    """
    key, m, out = (free_name(docs, n) for n in ("quality_host", "quality_measures", "quality"))
    measured = saved(docs.withColumns({key: group_key(F.col(host)), m: measure("text")}).drop(*drop), "host-measures")
    rates = host_rates(
        measured.select(F.col(key).alias("host_key"), *[v.alias(r) for r, v in failures(F.col(m)).items()]),
        [*BASE_RULES, *HOST_RULES],
    )
    host_verdict = free_name(measured, "quality_verdict")
    strictness = [F.least(F.greatest(F.col(f"{r}_excess"), F.lit(1.0)), F.lit(STRICTEST)).alias(r) for r in HOST_RULES]
    verdicts = rates.select(F.col("host_key").alias(key), F.struct(
        (F.greatest(*[F.col(r) for r in (*BASE_RULES, *HOST_RULES)]) > worst_rate).alias("failed"), *strictness
    ).alias(host_verdict))
    v = F.col(host_verdict)
    failed = failures(F.col(m), {r: v[r] for r in HOST_RULES})
    return measured.join(verdicts, key).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in drop],
        F.struct(
            F.col(f"{m}.*"), reduce(or_, [failed[r] for r in BASE_RULES]).alias("base_failed"),
            v["failed"].alias("host_failed"), (~reduce(or_, failed.values()) & ~v["failed"]).alias("kept"),
        ).alias(out),
    )


def kept_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that judge() keeps, with the columns of ``docs``."""
    judged = judge(docs, **options)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
