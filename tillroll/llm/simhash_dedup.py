"""Near-duplicate documents: SimHash fingerprints linked by meeting in the middle.

Two fingerprints that differ in at most ``2 * h`` bits share a third one within
``h`` bits of both. So every fingerprint stands for all variants within ``h``
bits, rows meet on variants, and fingerprints that meet are linked. Some bits of
a variant are the shuffle key, its cell, and the task that holds a cell spells
out the variants of the other bits: a fingerprint of 64 bits has 2,081 variants
within two bits, but only some tens of cells. Cells start from the leading bits.
Edited copies of one document share most of those, so a cell with too many
variants is split by the bits on which its fingerprints differ most evenly,
until all variants of each cell fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import read_table, small_side
from tillroll.session import ensure_checkpoint_dir

BITS = 64
# A cell: the mask of its own bits, and their values.
CELL = ["fixed", "value"]
# Shingles counted at once; their unpacked bits take 4 MB.
BLOCK = 1 << 16
# Fingerprints that share all leading bits, on average: their variants take a few megabytes.
PER_CELL = 256
# Variants of one cell: spelled out and sorted, they take some hundred megabytes.
CELL_VARIANTS = 2_000_000
# Further bits by which a larger cell is split.
SPLIT_BITS = 8


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Fingerprint a text by the majority of each bit over its shingles' hashes.

    A-Z are lower-cased and words split at ASCII white space. Repeated shingles
    count each time; a text of fewer words is one shingle, and one without
    words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its fingerprint ``bits`` as a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, bits long")


@lru_cache(64)
def flips(positions: tuple[int, ...], most: int) -> np.ndarray:
    """All masks with at most ``most`` bits set, at ``positions``, fewest first."""
    return np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(positions, n)], np.uint64)


def meet(cell: pd.DataFrame) -> pd.DataFrame:
    """Link the fingerprints of one cell that share a variant; one row per linked node and cell.

    ``cell`` has fingerprints ``bits``, their ``node`` and the flips ``left`` to
    spend on the bits outside the mask ``fixed``, which are the cell's own.
    """
    fixed = int(cell["fixed"].iloc[0]) % 2**BITS
    free = tuple(b for b in range(BITS) if not fixed >> b & 1)
    low = cell["bits"].to_numpy().view(np.uint64) & np.uint64(2**BITS - 1 - fixed)
    left = cell["left"].to_numpy()
    variants, owners = [], []
    for n in np.unique(left):
        own = np.flatnonzero(left == n)
        masks = flips(free, int(n))
        variants.append((low[own, None] ^ masks).ravel())
        owners.append(np.repeat(own.astype(np.int32), len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    ranked = np.sort(variants)
    shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    nodes = cell["node"].to_numpy()
    if not len(shared):
        return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
    at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    hit = shared[at] == variants
    at, owners = at[hit], owners[hit]
    first = np.full(len(shared), len(cell), np.int32)
    np.minimum.at(first, at, owners)
    root = _roots(owners, first[at], len(cell))
    linked = np.flatnonzero(root != np.arange(len(cell)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index that each of ``n`` indexes reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if np.array_equal(high, low):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped


def link_fingerprints(prints: DataFrame, distinct: int, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` between nodes, enough to connect all whose fingerprints differ in ``max_bits`` or fewer.

    ``prints`` has one row per fingerprint: ``bits`` and a ``node`` number.
    ``distinct``, their count, sets how many leading bits the cells start from.
    ``max_bits`` must be even: each side then spends half of it, and sharing a
    variant proves the distance.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError(f"max_bits must be even, not {max_bits}")
    half = max_bits // 2
    n_fixed = min(24, max(4, (distinct // PER_CELL).bit_length()))
    lead = tuple(range(BITS - n_fixed, BITS))
    spent = [F.struct(_long(int(m)).alias("mask"), F.lit(int(m).bit_count()).alias("spent")) for m in flips(lead, half)]
    fixed = _long(sum(1 << b for b in lead))
    dealt = prints.select("bits", "node", F.explode(F.array(*spent)).alias("flip")).select(
        fixed.alias("fixed"), F.col("bits").bitwiseXOR(F.col("flip.mask")).bitwiseAND(fixed).alias("value"),
        "bits", "node", (F.lit(half) - F.col("flip.spent")).alias("left"),
    )
    cells = None
    while True:
        crowded = crowded_cells(dealt, BITS - n_fixed, half).checkpoint()
        n_crowded = crowded.count()
        fitting = dealt.join(small_side(crowded, n_crowded), CELL, "left_anti") if n_crowded else dealt
        cells = cells.union(fitting) if cells else fitting
        if not n_crowded:
            return cells.groupBy(CELL).applyInPandas(meet, "a long, b long").distinct()
        dealt = split_cells(dealt.join(small_side(crowded, n_crowded), CELL, "left_semi"), half).checkpoint()
        n_fixed += SPLIT_BITS


def _long(bits: int) -> Column:
    """64 bits as a constant long."""
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def crowded_cells(dealt: DataFrame, free_bits: int, most: int) -> DataFrame:
    """Cells whose fingerprints have more than ``CELL_VARIANTS`` variants within the flips left to them."""
    sizes = F.array(*[F.lit(sum(comb(free_bits, n) for n in range(left + 1))).cast("long") for left in range(most + 1)])
    return dealt.groupBy(CELL).agg(F.sum(F.get(sizes, "left")).alias("variants")).where(F.col("variants") > CELL_VARIANTS).select(CELL)


def split_cells(dealt: DataFrame, most: int) -> DataFrame:
    """Deal the fingerprints of each cell to smaller ones, by the free bits that divide them most evenly.

    Distinct fingerprints differ somewhere, so repeated splits part any family.
    """
    one = lambda k: F.shiftrightunsigned("bits", k).bitwiseAND(F.lit(1))
    taken = lambda k: F.shiftrightunsigned("fixed", k).bitwiseAND(F.lit(1)) == 1
    lean = [
        F.struct(
            F.when(taken(k), None).otherwise(-F.abs(F.sum(one(k) * 2 - 1))).alias("even"),
            F.when(taken(k), 0).otherwise(_long(1 << k)).alias("mask"),
        )
        for k in range(BITS)
    ]
    by = dealt.groupBy(CELL).agg(F.slice(F.sort_array(F.array(*lean), asc=False), 1, SPLIT_BITS)["mask"].alias("by"))
    either = lambda picked: reduce(lambda a, b: a.bitwiseOR(b), picked, F.lit(0).cast("long"))
    flipped = [
        F.struct(either([F.get("by", i) for i in c]).alias("mask"), F.lit(n).alias("spent"))
        for n in range(most + 1) for c in combinations(range(SPLIT_BITS), n)
    ]
    added = either([F.get("by", i) for i in range(SPLIT_BITS)])
    return (
        dealt.join(small_side(by, by.count()), CELL)
        .select("*", added.alias("added"), F.explode(F.array(*flipped)).alias("flip"))
        .where("flip.spent <= left")
        .selectExpr("fixed | added as fixed", "value | ((bits ^ flip.mask) & added) as value", "bits", "node", "left - flip.spent as left")
    )


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return ``doc_id``, ``bits`` and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach. Equal
    fingerprints, among them those of texts without words, are always linked.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = fingerprints(docs, shingle_words).checkpoint()
    groups = printed.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    found = connected_components(link_fingerprints(groups, groups.count(), max_bits))
    classes = groups.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return printed.join(classes, "bits", "left").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    Should ``docs`` repeat a ``doc_id``, one of its rows stays.
    """
    groups = near_duplicates(docs, shingle_words=4, max_bits=4).where("doc_id = component_id").select("doc_id").checkpoint()
    kept = docs.join(groups.distinct(), "doc_id", "left_semi").select(*docs.columns)
    return kept if groups.count() == groups.distinct().count() else kept.dropDuplicates(["doc_id"])
