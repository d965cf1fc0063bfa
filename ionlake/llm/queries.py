"""Named corpus queries: each applies one job of this package to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionlake.llm import (
    byte_pairs, host_rules, languages, main_text, mixing, near_duplicates, pieces, repeated_passages,
    sharding, site_quality, whitening,
)
from ionlake.llm.tables import documents
from ionlake.session import new_work_path, read_table


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 40 shards of near equal bytes."""
    placed = sharding.shard_documents(documents(spark, root), new_work_path(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: weights 5, 2, 1 by source, half as many words again as there are."""
    mixed = mixing.mix(documents(spark, root).select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source",
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by their own measures and by the failure rates of their source."""
    judged = host_rules.judge(documents(spark, root).select("doc_id", "text", "source"), drop=("text",))
    return judged.select("doc_id", "quality.*")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents under the 32k SentencePiece vocabulary in
    TOKENIZER_DIR, and the digest of what the ids decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    _, _, round_trip = pieces.piece_functions(spark, model)
    coded = documents(spark, root).select("doc_id", round_trip("text").alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        pieces.ids_digest(F.col("coded.ids")).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents under the 50k byte-level BPE vocabulary in
    TOKENIZER_DIR, and the digest of what the ids decode to."""
    _, _, round_trip = byte_pairs.byte_pair_functions(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = documents(spark, root).select("doc_id", round_trip("text").alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        byte_pairs.ids_digest(F.col("coded.ids")).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents from filters learnt on four fifths of them."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    filters = languages.fit_filters(docs.where(~held_out))
    found = languages.identify(docs.select("doc_id", "text", held_out.alias("held_out")), filters)
    return found.select("doc_id", "held_out", "language.*")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose 5-word shingles agree by 80 percent or more."""
    return near_duplicates.near_duplicates(documents(spark, root))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove every 400-byte string that occurs twice from all documents, and report what is left."""
    return repeated_passages.removal_report(documents(spark, root))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    found = main_text.extract(pages, main_text.fit_costs(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def score_site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by their form and by the record of their source and language section."""
    return site_quality.score(documents(spark, root), read_table(spark, root, "labels"))
