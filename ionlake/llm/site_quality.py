"""Quality scores that combine a document's own evidence with its site's record.

A classifier scores each text by its form. The scores are then averaged by host and by section of
a host (its path), as posteriors of beta distributions: a section with few documents stays close
to its host, a host with few documents close to the whole corpus. How close follows from how much
hosts and sections really differ. A document's score adds its own evidence to its section's.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ionlake.llm.host_rules import measures, prior_strength
from ionlake.llm.tables import group_key
from ionlake.session import saved

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))


def form(text: str | None) -> list[float] | None:
    """What a text looks like, whatever it says; None without words.

    Shares of symbols, capitals, digits, exclamation marks, repeated lines and repeated words, the
    mean word length and whether there are fewer than ten words.
    """
    words, chars, symbols, lines, dup_lines, repeated = measures(text)
    if not words:
        return None
    data = text.encode()
    share = [symbols / chars] + [(len(data) - len(data.translate(None, c))) / chars for c in (UPPER, DIGITS, b"!")]
    return [*share, dup_lines / lines, repeated / words, chars / words, float(words < 10)]


@F.pandas_udf(ArrayType(DoubleType()))
def forms(texts: pd.Series) -> pd.Series:
    """form() of each text."""
    return pd.Series([form(t) for t in texts], dtype=object)


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def posteriors(scored: DataFrame, keys: list[str], above: Column, name: str) -> DataFrame:
    """Mean score of each group of ``keys``, shrunken towards ``above``, as a column ``name``.

    ``above`` is the rate of the level above, a function of the group's columns.
    """
    groups = saved(
        scored.groupBy(*keys).agg(F.sum("p").alias("good"), F.count("*").alias("n"), F.first("host_rate").alias("host_rate")),
        "site-quality",
    )
    r = groups.agg(
        F.sum("good") / F.sum("n"), F.avg(F.pow(F.col("good") / F.col("n") - above, 2)), F.avg(1 / F.col("n"))
    ).first()
    strength = prior_strength(*[v or 0.0 for v in r])
    return groups.select(*keys, ((F.col("good") + above * strength) / (F.col("n") + strength)).alias(name))


def score(
    docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang", labelled_documents: int = 50_000
) -> DataFrame:
    """doc_id, own_score, host_rate, section_rate, score and kept (score of 0.5 or more).

    ``docs`` has doc_id, text and the columns that name a document's host and section; ``labels``
    has doc_id and quality (1 good, 0 bad). The classifier learns from about ``labelled_documents``
    of them, chosen by hash. Texts without words, NULL included, get score 0 and are not kept.
    Missing hosts and sections form groups of their own. Without labels of both kinds, the
    documents' own evidence is left out and all rates are the share of good labels (0.5 if none).
    """
    formed = saved(
        docs.select(
            "doc_id", group_key(F.col(host)).alias("host"), group_key(F.col(section)).alias("section"), forms("text").alias("form")
        ),
        "quality-forms",
    )
    known = labels.where("quality IS NOT NULL").select(F.col("doc_id"), F.col("quality").cast("double").alias("label"))
    part = labelled_documents / max(1, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    vector = array_to_vector("form").alias("form")
    rows = formed.where("form IS NOT NULL").join(known, "doc_id").select("label", vector)
    kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    rate = (kinds.get(1.0, 0) + 0.5) / (sum(kinds.values()) + 1)
    some = formed.where("form IS NOT NULL")
    if len(kinds) > 1:
        model = LogisticRegression(featuresCol="form", labelCol="label", regParam=1e-3).fit(rows)
        some = model.transform(some.withColumn("form", vector)).select(
            "doc_id", "host", "section", vector_to_array("probability")[1].alias("p")
        )
    else:
        some = some.select("doc_id", "host", "section", F.lit(rate).alias("p"))
    scored = saved(some.withColumn("p", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), "p"))), "quality-scores")
    all_rate = F.lit(scored.agg(F.avg("p")).first()[0] or rate)
    hosts = posteriors(scored.withColumn("host_rate", all_rate), ["host"], all_rate, "host_rate")
    scored = scored.join(hosts, "host")
    sections = posteriors(scored, ["host", "section"], F.col("host_rate"), "section_rate")
    total = logit(F.col("p")) - math.log(rate / (1 - rate)) + logit(F.col("section_rate"))
    found = scored.join(sections, ["host", "section"]).select(
        "doc_id", F.col("p").alias("own_score"), "host_rate", "section_rate", (1 / (1 + F.exp(-total))).alias("score")
    )
    none = formed.where("form IS NULL").select("doc_id", *[F.lit(0.0).alias(c) for c in found.columns[1:]])
    return found.union(none).withColumn("kept", F.col("score") >= 0.5)
