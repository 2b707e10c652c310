"""Language identification of whole documents with a byte-level recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_rnn
from tillroll.llm.tables import read_table, utf8_buffer

UNDETERMINED = "und"
# Windows labelled at once; their states take about 25 MB.
BLOCK = 1024


@dataclass
class LanguageModel:
    languages: list[str]
    network: byte_rnn.ByteRnn | None


def train_language_model(docs: DataFrame, per_language: int = 384) -> LanguageModel:
    """Learn the languages named in ``lang`` from ``text``.

    The fit uses a bounded sample: the whole texts of at most ``per_language``
    documents of each language, one for each bucket of a hash of ``doc_id``.
    Rows without text or language teach nothing; without any such row the model
    knows no language and calls every document undetermined.
    """
    order = F.xxhash64(F.col("doc_id"))
    labelled = docs.where("lang is not null and text is not null")
    chosen = (
        labelled.groupBy("lang", F.pmod(order, F.lit(per_language)).alias("bucket"))
        .agg(F.min_by("doc_id", order).alias("doc_id"))
        .select("doc_id")
    )
    sample = (
        labelled.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), "doc_id", "left_semi")
        .orderBy("doc_id", "lang", "text")
        .select("lang", "text")
        .toArrow()
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], None)
    data, bounds = utf8_buffer(pa.concat_arrays(sample["text"].chunks))
    starts, lengths, rows = byte_rnn.cut_windows(data, bounds)
    if not len(starts):
        return LanguageModel([], None)
    classes = np.searchsorted(languages, sample["lang"].to_pylist())[rows]
    windows, real = byte_rnn.gather(data, starts, lengths)
    return LanguageModel(languages, byte_rnn.train(windows, real, classes, len(languages)))


def identify(docs: DataFrame, model: LanguageModel, into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and its score to every row of ``docs``, in the columns named ``into``.

    Every byte of a text is labelled; the document's probabilities are the mean
    over its bytes, and the score is that of the language named. Null, empty
    and letterless texts get ``und`` with score 0. Columns of ``docs`` that
    bear the new names are replaced.
    """
    kept = docs.drop(*into)
    text_at, names = kept.columns.index("text"), [*kept.columns, *into]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(text_at)
            named = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model.network is None:
                best, score = np.full(len(named), UNDETERMINED, object), np.zeros(len(named))
            else:
                pooled = pool_probabilities(text, model.network, len(model.languages))
                best = np.where(named, np.array(model.languages, object)[pooled.argmax(axis=1)], UNDETERMINED)
                score = np.where(named, pooled.max(axis=1), 0.0)
            columns = [*batch.columns, pa.array(best, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    new = F.lit("").alias(into[0]), F.lit(0.0).alias(into[1])
    return kept.mapInArrow(label, kept.select("*", *new).schema)


def pool_probabilities(text: pa.Array, network: byte_rnn.ByteRnn, n_classes: int) -> np.ndarray:
    """Mean class probabilities of each text over all its bytes; zeros for an empty text."""
    data, bounds = utf8_buffer(text)
    starts, lengths, rows = byte_rnn.cut_windows(data, bounds)
    pooled = np.zeros((len(text), n_classes))
    for at in range(0, len(starts), BLOCK):
        part = slice(at, at + BLOCK)
        windows, real = byte_rnn.gather(data, starts[part], lengths[part])
        weight = byte_rnn._by_step(real).transpose(0, 2, 1).astype(np.float32)
        np.add.at(pooled, rows[part], np.einsum("sbgk,sbg->bk", network.label(windows), weight))
    return pooled / np.maximum(np.diff(bounds), 1)[:, None]


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and fill in the ``lang`` of those that lack it.

    No language can be told without text or a letter in it, or if no document
    names its language. Repeated rows are kept as they are.
    """
    named = identify(docs, train_language_model(docs), ("_told", "_sure")).where(F.col("_told") != UNDETERMINED)
    return named.withColumn("lang", F.coalesce("lang", "_told")).select(*docs.columns)
