"""Find licence notices in documents.

Overlapping five-word windows of every text get MinHash signatures over their
words: the words' hashes in order, with the four least and the four greatest as
bands. Windows that share a band with a window of a notice make the pair a
candidate; equal windows always do. Candidates are then verified: the document
must hold most of the notice's five-word shingles exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.license_texts import notices as license_notices
from tillroll.llm.tables import read_table, small_side
from tillroll.session import ensure_checkpoint_dir

WINDOW = 5


def _codes(text: Column) -> Column:
    """Hash of each word in lower case, without the punctuation around it."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}-]+"), lambda w: w != "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def _windows(codes: str) -> Column:
    last = F.size(codes) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.slice(codes, at + 1, WINDOW))


def _bands(codes: str) -> Column:
    """Two band keys for each window."""
    ranked = F.transform(_windows(codes), lambda w: F.sort_array(w))
    key = lambda w, n: F.xxhash64(F.lit(n), *[F.get(w, n + k) for k in range(WINDOW - 1)])
    return F.flatten(F.transform(ranked, lambda w: F.array(key(w, 0), key(w, 1))))


def scan_licenses(docs: DataFrame, notices: DataFrame, containment: float = 0.8) -> DataFrame:
    """Return ``doc_id``, ``license`` and the largest share ``found`` of any of its notices, for every licence that a document holds.

    ``notices`` has ``license`` and ``text``, and may have several rows for one
    licence; texts of fewer than five words are never found. Null texts hold
    nothing, and rows that repeat an id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    coded = notices.select("license", F.xxhash64("license", "text").alias("notice"), _codes(F.col("text")).alias("codes")).distinct().checkpoint()
    # Outer, as an inner explode would evaluate the windows twice.
    bands = lambda df, key: df.select(key, F.explode_outer(_bands("codes")).alias("band"))
    shingles = lambda df, key: df.select(key, F.explode_outer(F.transform(_windows("codes"), lambda w: F.xxhash64(w))).alias("shingle")).distinct()
    templates, wanted = bands(coded, "notice").distinct().checkpoint(), shingles(coded, "notice").checkpoint()
    texts = docs.select("doc_id", _codes(F.col("text")).alias("codes"))
    candidates = bands(texts, "doc_id").join(small_side(templates, templates.count()), "band").select("doc_id", "notice").distinct().checkpoint()
    suspects = candidates.select("doc_id").distinct()
    read = docs.select("doc_id", "text").join(small_side(suspects, candidates.count()), "doc_id", "left_semi")
    held = shingles(read.select("doc_id", _codes(F.col("text")).alias("codes")), "doc_id")
    sizes = wanted.groupBy("notice").agg(F.count("shingle").alias("size")).join(coded.select("notice", "license"), "notice")
    matched = held.join(small_side(wanted, wanted.count()), "shingle").join(candidates, ["doc_id", "notice"], "left_semi")
    return (
        matched.groupBy("doc_id", "notice").count().join(small_side(sizes, coded.count()), "notice")
        .groupBy("doc_id", "license").agg(F.max(F.col("count") / F.col("size")).alias("found"))
        .where(F.col("found") >= containment)
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that any document names or grants."""
    known = spark.createDataFrame(license_notices(WINDOW), "license string, text string")
    return scan_licenses(read_table(spark, tables_dir, "documents"), known)
