"""How text filters interact: what each one removes, in every order of applying them.

Documents are counted by the set of filters that they fail, once. All orders of
n filters are paths through the lattice of 2**n subsets: a state is the set of
filters that have run, and an edge runs one more. What an edge removes depends
only on the state it leaves, so it is worked out once per edge; an order reads
its steps from the edges along its path. The number of paths that reach an edge,
times those that leave it, weights its removals for the filter's Shapley value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table

# Filters by letter: too few words, too few distinct words, too many capitals, markup characters, a copy.
FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bytes of UTF-8 that continue a character.
CONTINUING = bytes(range(0x80, 0xC0))
MARKUP = re.compile(rb"[#$%&*|]")


def text_failures(text: bytes) -> int:
    """Bits 0 to 3: which of the filters A to D a text fails."""
    words = text.split()
    n_chars = len(text.translate(None, CONTINUING))
    n_capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * n_capitals > 3 * n_chars, bool(MARKUP.search(text))]
    return sum(bad << bit for bit, bad in enumerate(failed))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: ``part``, ``mask``, ``docs``, ``good``, ``toxic``.

    A part is a value of ``lang``, null as the empty string. Of equal texts the
    one with the smallest ``doc_id`` is no copy. Null texts count as empty.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(2).cast(pa.large_binary())]
            masks = pa.array(map(text_failures, texts), pa.int32())
            digests = pa.array((hashlib.sha256(t).digest() for t in texts), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), masks, digests], names=["doc_id", "part", "mask", "digest"])

    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    failed = texts.mapInArrow(judged, "doc_id long, part string, mask int, digest binary")
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    # Copies are added up before they meet, so a text's row count is bounded by its parts and labels.
    texts = failed.join(marks, "doc_id", "left").groupBy("digest", "mask", "part", "quality", "toxic").agg(
        F.count("*").alias("docs"), F.min("doc_id").alias("first")
    )
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "quality", "toxic"))
    original = F.when(place == 1, 1).otherwise(0)
    copy = 1 << FILTERS.index("E")
    split = F.array(F.struct("mask", original.alias("n")), F.struct(F.col("mask").bitwiseOR(copy).alias("mask"), (F.col("docs") - original).alias("n")))
    return (
        texts.select("part", "quality", "toxic", split.alias("split"))
        .select("part", "quality", "toxic", F.inline("split"))
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("docs"),
            F.coalesce(F.sum(F.when(F.col("quality"), F.col("n"))), F.lit(0)).alias("good"),
            F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("toxic"),
        )
    )


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """Every edge as (filters run before, filter run, orders that pass it)."""
    reaching, leaving = [0] * (1 << n), [0] * (1 << n)
    reaching[0] = leaving[-1] = 1
    outside = lambda state: [f for f in range(n) if not state >> f & 1]
    for state in range(1 << n):
        for f in outside(state):
            reaching[state | 1 << f] += reaching[state]
    for state in reversed(range((1 << n) - 1)):
        leaving[state] = sum(leaving[state | 1 << f] for f in outside(state))
    return [(state, f, reaching[state] * leaving[state | 1 << f]) for state in range(1 << n) for f in outside(state)]


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Steps of every order of ``filters`` in every part, from the counts of ``failure_counts``.

    ``kept`` documents are left after a step, which ``removed`` some. Of those
    that fail its filter, ``redundant`` had gone before; ``unique_fails`` fail
    no other. ``shapley`` adds up what the filter removes over all orders.
    """
    spark = counts.sparkSession
    n = len(filters)
    edges = F.array(*[F.struct(*map(F.lit, edge)).cast("struct<before:int,filter:int,orders:bigint>") for edge in lattice_edges(n)])
    hit, gone = F.expr("(mask & (1 << filter)) <> 0"), F.expr("(mask & before) <> 0")
    total = lambda condition, column="docs": F.sum(F.when(condition, F.col(column)).otherwise(0))
    # A part has at most 2**n rows of counts.
    passed = counts.select("*", F.inline(edges)).groupBy("part", "before", "filter", "orders").agg(
        total(~gone & ~hit).alias("kept"),
        total(~gone & hit).alias("removed"),
        total(gone & hit).alias("redundant"),
        total(F.expr("mask = 1 << filter")).alias("unique_fails"),
        total(~gone & hit, "good").alias("good_lost"),
        total(~gone & hit, "toxic").alias("toxic_lost"),
    )
    weighted = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    steps = [
        ("".join(filters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
        for order in permutations(range(n)) for step in range(n)
    ]
    paths = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, before int, filter int"))
    return passed.withColumn("shapley", weighted).join(paths, ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in all 120 orders."""
    return interactions(failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))
