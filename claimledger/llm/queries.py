"""The text operators applied to whole tables: functions of ``(spark, data_dir)``.

Each returns one row per document, page or conversation, with lists and texts
replaced by counts and SHA-256 digests, so that results stay small and can be
compared between runs.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimledger.llm import (
    contamination, disclosure, language, licenses, link_trust, near_duplicates, ngram_join, quality, repeated_passages,
    segmentation, vector_codes, whitening,
)
from claimledger.session import broadcast_if_small


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _digest(items: F.Column) -> F.Column:
    """SHA-256 of an array's strings, comma-joined."""
    return F.sha2(F.array_join(items, ","), 256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    judged = quality.judge_quality(quality.with_counts(docs).drop("text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "distance")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = repeated_passages.repeated_passages(docs).select(
        "doc_id", "text_key", "n_removed", F.sha2("kept_text", 256).alias("cut_sha256"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words.alias("words"))
    spaces = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    whole = whole.select("doc_id", "text_key", F.when(F.col("words") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"),
                         F.sha2("words", 256).alias("whole_sha256"))
    return whole.join(cut.dropDuplicates(["doc_id", "text_key"]), ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that contaminates it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), _digest(items).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        F.array_max(F.transform("passages", lambda p: p.n_words)).alias("longest_passage"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed."""
    return link_trust.judge_urls(_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model that has not seen a quarter of them."""
    docs = _table(spark, data_dir, "documents")
    seen = docs.filter(~language.held_out(F.col("doc_id"))).select("text", "lang", F.col("doc_id").alias("key"))
    found = language.identify(docs.select("doc_id", "text"), language.fit(seen))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing words in every document."""
    found = disclosure.find_private(_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, [*disclosure.KINDS, disclosure.TERM]))

    def listed(spans: F.Column) -> F.Column:
        return F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(kinds, s.kind), s.start.cast("string"), s["end"].cast("string")))

    term = F.transform("terms", lambda t: F.struct(t.start.alias("start"), F.lit(len(disclosure.KINDS)).alias("kind"), t["end"].alias("end")))
    return found.select(
        "doc_id", *[_number_of(i).alias(f"n_{kind}") for i, kind in enumerate(disclosure.KINDS)],
        _digest(listed(F.col("spans"))).alias("base_sha256"),
        F.array_join(listed(F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", term))), ",").alias("spans"))


def _number_of(kind: int) -> F.Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def sampled_segmentations(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document into SentencePiece pieces."""
    model = segmentation.model_bytes(model_file)
    return segmentation.sample_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")


def ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document that shares 90 percent or more of its three-word shingles."""
    return ngram_join.join_by_ngrams(_table(spark, data_dir, "documents"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the errors summed per label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(_table(spark, data_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, np.concatenate([b.ravel() for b in books]) if books else [])).encode()).hexdigest()
    errors = broadcast_if_small(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(errors, codes["label"].eqNullSafe(errors["of"])).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 32 principal components, scaled to variance one; a row per component."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    rows = found.rows.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, found.explained)) if found.explained else F.array().cast("array<double>")
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"))
