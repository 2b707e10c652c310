"""Near-duplicate documents by the share of word shingles they have in common.

One-permutation hashing: a text's shingle hashes fall into equal ranges, and the
smallest of each range is one value of its signature. An empty range takes the
value of the first filled one in an order of its own, the same for all texts, so
that every value agrees between two texts as often as they share shingles.
Texts with the same values throughout a band share a bucket, and each is compared
with the centre that it meets most often: stars have no more edges than texts.

A text that then belongs to another group than most of a bucket is compared with
all others there, many such texts at a time, so no link hides behind a centre.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import join_counted, read_table
from tillroll.session import ensure_checkpoint_dir

# At a similarity of 0.8, two texts miss each other in all bands once in 200,000 times.
BANDS, BAND_VALUES = 40, 6
RANGES = BANDS * BAND_VALUES
# Texts that pass one block in one task, and texts that a block holds in memory, some hundred kilobytes.
PASSING, HELD = 2_000, 256
# Odd multipliers that mix 64-bit numbers.
MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]

_random = np.random.default_rng(7)
# For each range, the order in which it looks for a filled one.
PROBES = _random.permuted(np.tile(np.arange(RANGES), (RANGES, 1)), axis=1)
WEIGHTS = _random.integers(1, 2**63, (BANDS, BAND_VALUES), np.uint64) | np.uint64(1)
BOUNDS = np.array([i * 2**64 // RANGES for i in range(RANGES)], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * MIX[1]
    values = (values ^ values >> np.uint64(27)) * MIX[2]
    return values ^ values >> np.uint64(31)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``width`` words.

    A-Z are lower-cased and words split at ASCII white space. Fewer words make
    one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    joined = np.zeros(len(words) - span + 1, np.uint64)
    for k in range(span):
        joined = _mixed(joined * MIX[0] + hashes[k : k + len(joined)])
    return np.unique(joined)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One bucket number per band, for a text with at least one shingle."""
    starts = np.searchsorted(found, BOUNDS)
    filled = np.diff(starts, append=len(found)) > 0
    source = np.arange(RANGES)
    empty = np.flatnonzero(~filled)
    source[empty] = PROBES[empty, filled[PROBES[empty]].argmax(axis=1)]
    signature = found[starts[source]].reshape(BANDS, BAND_VALUES)
    return _mixed((_mixed(signature) * WEIGHTS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row: ``doc_id``, number of shingles ``size``, a number ``node`` for the shingle set, and band ``keys``."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.large_binary()):
                found = shingles(text.as_py() or b"", width)
                keys = band_keys(found).view(np.int64) if len(found) else []
                rows.append((len(found), set_number(found), keys))
            sizes, nodes, keys = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "size", "node", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketched, "doc_id long, size long, node long, keys array<long>")


def set_number(found: np.ndarray) -> int:
    """A 64-bit number that stands for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def centres(met: DataFrame) -> DataFrame:
    """``node`` and its ``centre``: of all buckets' centres, the one that it meets most often.

    ``met`` has ``key``, ``node`` and the bucket's number of nodes, ``n``. The
    centre of a bucket is the node that meets most others over all its buckets:
    among edited copies of one text, a copy close to all of them.
    """
    known = met.groupBy("node").agg(F.sum("n").alias("known"))
    best = F.max_by("node", F.struct("known", "node")).alias("centre")
    chosen = met.join(known, "node").groupBy("key").agg(F.count("*").alias("n"), best).checkpoint()
    shared = join_counted(met.select("key", "node"), chosen, "key").where("centre <> node").groupBy("node", "centre").agg(F.count("*").alias("share"))
    return shared.groupBy("node").agg(F.max_by("centre", F.struct("share", "centre")).alias("centre"))


def strays(met: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes outside the largest group of a bucket, and all nodes of such buckets, as (block, node).

    A block gathers up to some ``HELD`` strays of one largest group, and every
    node that shares a bucket with a stray of that group goes to all its blocks.
    """
    grouped = met.select("key", "node").join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))
    parts = grouped.groupBy("key", "group").agg(F.count("*").alias("members"))
    mixed = parts.groupBy("key").agg(
        F.sum("members").alias("n"), F.max_by("group", F.struct("members", "group")).alias("main"), F.count("*").alias("groups")
    )
    members = join_counted(grouped, mixed.where("groups > 1").drop("groups").checkpoint(), "key")
    members = members.groupBy("main", "node").agg(F.first("group").alias("group")).checkpoint()
    outside = members.where("group <> main").select("main", "node")
    slices = members.groupBy("main").agg(F.count("*").alias("n"), F.ceil(F.count_if(F.col("group") != F.col("main")) / HELD).cast("int").alias("slices"))
    slices = slices.checkpoint()
    block = lambda part: F.xxhash64("main", part).alias("block")
    held = join_counted(outside, slices, "main").select(block(F.pmod(F.hash("node"), "slices")), "node")
    every = join_counted(members, slices, "main").select("main", "node", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("part"))
    return held, every.select(block(F.col("part")), "node")


def confirmed(docs: DataFrame, nodes: DataFrame, held: DataFrame, passing: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``-``b`` between the ``held`` and the ``passing`` nodes of each block that share ``percent`` of their shingles.

    ``nodes`` names a ``doc_id`` for each ``node``. In a task the held sets of a
    block come first and stay, and the others pass one at a time; a block with
    many passing nodes is dealt to several tasks.
    """
    parts = passing.groupBy("block").agg(F.count("*").alias("n"), F.ceil(F.count("*") / PASSING).cast("int").alias("parts")).checkpoint()
    first = held.join(parts, "block").select("node", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("kind"))
    rest = join_counted(passing, parts, "block").select("node", "block", F.pmod(F.hash("node"), "parts").alias("part"), F.lit(1).alias("kind"))
    sent = first.union(rest).groupBy("node").agg(F.collect_list(F.struct("block", "part", "kind")).alias("to"))
    mail = docs.select("doc_id", "text").join(sent.join(nodes, "node"), "doc_id").select("node", "to", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py() or b"", width) for t in batch.column(2).cast(pa.large_binary())]
            # A repeated doc_id may hold another text than the node's.
            own = pa.array([set_number(s) == n for s, n in zip(sets, batch.column(0).to_pylist())], pa.bool_())
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], names=["node", "to", "found"]).filter(own)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block = None, Block()
        for batch in batches:
            a, b = [], []
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist())
            for (*place, kind), node, found in zip(keys, batch.column(3).to_pylist(), batch.column(4)):
                if place != at:
                    at, block = place, Block()
                found = np.frombuffer(found.as_py(), np.uint64)
                if kind:
                    linked = [n for n in block.alike(found, percent) if n != node]
                    a += linked
                    b += [node] * len(linked)
                else:
                    block.hold(node, found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    sets = mail.mapInArrow(hashed, "node long, to array<struct<block:long,part:int,kind:int>>, found binary").select("node", "found", F.inline("to"))
    dealt = sets.repartition("block", "part").sortWithinPartitions("block", "part", "kind", "node")
    return dealt.select("block", "part", "kind", "node", "found").mapInArrow(compared, "a long, b long")


class Block:
    """Shingle sets held in memory, to be compared with one set after another."""

    def __init__(self) -> None:
        self.nodes: list[int] = []
        self.sets: list[np.ndarray] = []
        self.index = None

    def hold(self, node: int, found: np.ndarray) -> None:
        self.nodes.append(node)
        self.sets.append(found)

    def alike(self, found: np.ndarray, percent: int) -> list[int]:
        """Held nodes that share ``percent`` of all their shingles with ``found``."""
        if not self.sets:
            return []
        if self.index is None:
            sizes = np.array([len(s) for s in self.sets])
            every, owner = np.concatenate(self.sets), np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(every, kind="stable")
            self.index = every[order], owner[order], sizes
        every, owner, sizes = self.index
        start, end = np.searchsorted(every, found), np.searchsorted(every, found, "right")
        hits = end - start
        places = np.arange(hits.sum()) + np.repeat(start - (np.cumsum(hits) - hits), hits)
        shared = np.bincount(owner[places], minlength=len(sizes))
        return [self.nodes[i] for i in np.flatnonzero(100 * shared >= percent * (sizes + len(found) - shared))]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Texts are linked if they share at least ``percent`` of their distinct
    shingles; ``component_id`` is the smallest ``doc_id`` that links reach.
    Null texts and texts without words are linked with nothing. Rows that repeat
    a ``doc_id`` are judged by their own text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _sketches(docs, shingle_words).checkpoint()
    texts = rows.where("size > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), F.first("size").alias("size"), F.first("keys").alias("keys")
    ).checkpoint()
    keyed = texts.select("node", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn("size", F.col("n")).checkpoint()
    met = join_counted(keyed, buckets, "key").withColumnRenamed("size", "n").checkpoint()
    nodes = texts.select("node", "doc_id")
    stars = centres(met).checkpoint()
    held, passing = stars.select(F.col("centre").alias("block"), F.col("centre").alias("node")).distinct(), stars.select(F.col("centre").alias("block"), "node")
    links = confirmed(docs, nodes, held, passing, shingle_words, percent).checkpoint()
    held, passing = strays(met, connected_components(links))
    links = links.union(confirmed(docs, nodes, held, passing, shingle_words, percent)).checkpoint()
    found = connected_components(links)
    groups = texts.select("node", "doc_id", "n").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).checkpoint()
    labelled = join_counted(groups, least, "component").select("node", "n", "component_id").checkpoint()
    alone = rows.where("size = 0 or doc_id is null").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    shared = rows.where("size > 0 and doc_id is not null").select("doc_id", F.col("size").alias("n_shingles"), "node")
    return join_counted(shared, labelled, "node").select("doc_id", "n_shingles", "component_id").union(alone)


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles, and the one to keep of each."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
