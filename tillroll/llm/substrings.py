"""Remove byte strings that occur more than once in a corpus.

Whether a long string occurs twice is settled by suffixes cut to that length.
Indexing every byte's suffix would take many times the corpus, so each window
is first tied to an anchor, a place in it that depends on its bytes alone.
Windows whose anchor is unique cannot repeat and drop out; runs of windows that
repeat as a whole are settled by one hash. Only the windows left, around the
ends of repeated passages, enter suffix indexes, dealt over tasks by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import blocks, read_table, utf8_buffer
from tillroll.session import ensure_checkpoint_dir

GRAM = 32
# Bytes examined at once. Hashes and places of their windows take some hundred times as much.
BLOCK = 1 << 18
POSITION = np.uint64((1 << 21) - 1)
# Surroundings of one anchor that a task indexes; a more frequent anchor's windows are split over several.
SURROUNDINGS = 4096
RUNS = "row long, begin long, starts int, anchor long, context long"


@lru_cache(1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte, and the powers of an odd base and of its inverse modulo 2**64."""
    values = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = np.array([[base], [pow(base, -1, 2**64)]], np.uint64).repeat(size + 1, axis=1)
    powers[:, 0] = 1
    return values, *np.cumprod(powers, axis=1)


class Hashes:
    """Constant-time hashes of any part of a byte array."""

    def __init__(self, data: np.ndarray) -> None:
        values, powers, self.inverse = _tables(1 << max(BLOCK.bit_length(), len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hash of ``data[start:end]``; slices or index arrays of equal length."""
        at = self.inverse[start]
        mixed = (self.sums[end] - self.sums[start]) * at
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        return mixed


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring ``length``-byte windows that share an anchor.

    A window's anchor is the place in it whose 32 bytes hash lowest, the first
    such place on ties. It depends on the window alone, so equal windows have
    equal anchors. Yields arrays: row, first start in the row, number of
    starts, hash of the anchor and hash of all bytes the run covers.
    """
    for low in range(0, max(0, len(data) - length + 1), BLOCK):
        part = data[low : low + BLOCK + length - 1]
        n = len(part) - length + 1
        hashes = Hashes(part)
        grams = hashes.of(slice(0, len(part) - GRAM + 1), slice(GRAM, len(part) + 1))
        placed = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_window_minima(placed, length - GRAM + 1) & POSITION).astype(np.int64)
        rows = np.searchsorted(bounds, np.arange(low, low + n), "right") - 1
        fits = np.arange(low, low + n) + length <= bounds[rows + 1]
        marks = np.where(fits, anchors, -1)
        first = np.flatnonzero(np.diff(marks, prepend=-2))
        size = np.diff(first, append=n)
        first, size = first[marks[first] >= 0], size[marks[first] >= 0]
        at = anchors[first]
        context = hashes.of(first, first + size + length - 1) + (at - first).astype(np.uint64)
        yield rows[first], first + low - bounds[rows[first]], size, grams[at], context


def with_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key that tells apart rows of one id with different texts."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))


def runs_of(docs: DataFrame, length: int) -> DataFrame:
    """The window runs of every text, as ``RUNS``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RUNS.split(", ")]
        for batch in batches:
            data, bounds = utf8_buffer(batch.column(1))
            data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
            keys = batch.column(0).to_numpy()
            for row, begin, starts, anchor, context in window_runs(data, bounds, length):
                columns = keys[row], begin, starts.astype(np.int32), anchor.view(np.int64), context.view(np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    return docs.select("row", "text").mapInArrow(cut, RUNS)


def snippets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Cut the bytes of the ``wanted`` runs out of the texts."""
    per_row = wanted.groupBy("row").agg(F.collect_list(F.struct("begin", "starts", "anchor", "parts")).alias("runs"))
    given = docs.select("row", "text").join(per_row, "row").select("row", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, runs in zip(*(batch.column(i) for i in range(3))):
                data, runs = text.as_buffer(), runs.as_py()
                cuts = [data[r["begin"] : r["begin"] + r["starts"] + length - 1].to_pybytes() for r in runs]
                columns = [[row.as_py()] * len(runs), [r["begin"] for r in runs], [r["anchor"] for r in runs], [r["parts"] for r in runs], cuts]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["row", "begin", "anchor", "parts", "bytes"])

    return given.mapInArrow(cut, "row long, begin long, anchor long, parts int, bytes binary")


class SuffixIndexes:
    """A logarithmic family of sorted suffix indexes that notes which suffixes share their first bytes.

    Suffixes are ordered by the hash of their first ``length`` bytes, as only
    whole matches of that length count. Each added batch is sorted, scanned for
    equal neighbours, merge-scanned against every level, and then kept as a
    level; levels of like size merge, so there are only logarithmically many.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated: list[np.ndarray] = []
        self.size = 0

    def add(self, hashes: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        level = hashes[order], order + self.size
        self.size += len(hashes)
        same = level[0][1:] == level[0][:-1]
        self.repeated += [level[1][1:][same], level[1][:-1][same]]
        for other in self.levels:
            for (mine, places), (theirs, _) in ((level, other), (other, level)):
                at = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
                self.repeated.append(places[theirs[at] == mine])
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            last = self.levels.pop()
            both = np.concatenate([last[0], level[0]])
            order = np.argsort(both, kind="stable")
            level = both[order], np.concatenate([last[1], level[1]])[order]
        self.levels.append(level)

    def marks(self) -> np.ndarray:
        """Whether each suffix, in the order added, has an equal."""
        marked = np.zeros(self.size, bool)
        for places in self.repeated:
            marked[places] = True
        return marked


def repeated_in(cut: DataFrame, length: int) -> DataFrame:
    """Byte ranges ``row``, ``begin``, ``end`` that repeated windows of the snippets cover."""
    dealt = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).repartition("anchor", "part")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, origins = SuffixIndexes(), []
        for batch in (part for whole in batches for part in blocks(whole, "bytes", BLOCK)):
            data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
            sizes = pc.binary_length(batch.column("bytes")).to_numpy()
            windows = sizes - length + 1
            snippet = np.repeat(np.arange(len(sizes)), windows)
            within = np.arange(len(snippet)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = (np.cumsum(sizes) - sizes)[snippet] + within
            hashes = Hashes(data).of(start, start + length)
            parts, part, row, begin = (batch.column(c).to_numpy()[snippet] for c in ("parts", "part", "row", "begin"))
            own = (hashes % parts.astype(np.uint64)).astype(np.int64) == part
            family.add(hashes[own])
            origins.append((row[own], (begin + within)[own]))
        if not family.size:
            return
        marked = family.marks()
        row, start = (np.concatenate(c)[marked] for c in zip(*origins))
        first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(row, prepend=0) != 0))
        last = np.append(first[1:], len(start)) - 1
        yield pa.RecordBatch.from_arrays([pa.array(row[first]), pa.array(start[first]), pa.array(start[last] + length)], names=["row", "begin", "end"])

    return dealt.mapInArrow(index, "row long, begin long, end long")


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Ranges that cover exactly the bytes of every ``length``-byte string that starts in more than one place.

    ``docs`` comes from ``with_row_key``.
    """
    runs = runs_of(docs, length).checkpoint()
    repeated = runs.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    runs = runs.join(repeated, "anchor").checkpoint()
    contexts = runs.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(F.struct("row", "begin", "starts")).alias("one")).checkpoint()
    whole = runs.join(contexts.where("copies > 1").select("anchor", "context"), ["anchor", "context"])
    several = contexts.groupBy("anchor").count().where("count > 1")
    parts = F.ceil(F.col("count") / SURROUNDINGS).cast("int").alias("parts")
    wanted = contexts.join(several, "anchor").select("one.*", "anchor", parts)
    return whole.select("row", "begin", (F.col("begin") + F.col("starts") + length - 1).alias("end")).union(
        repeated_in(snippets(docs, wanted, length), length)
    )


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove from every text the bytes of strings of ``length`` bytes that also start elsewhere.

    Returns ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and the
    number ``n_spans`` of removed stretches. Both copies of a repeated string
    go, overlaps count, and matches never cross documents. A null text is
    empty; rows that repeat a document repeat its text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = with_row_key(docs)
    ranges = repeated_ranges(keyed, length).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    given = keyed.join(ranges, "row", "left").select("doc_id", "text", "ranges")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(t.as_buffer(), r.as_py() or []) for t, r in zip(batch.column(1), batch.column(2))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary(), pa.int64(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return given.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def _without(text: pa.Buffer, ranges: list[dict]) -> tuple[bytes, int, int, int]:
    kept, done, spans = [], 0, 0
    for begin, end in sorted((r["begin"], r["end"]) for r in ranges):
        if begin > done or not spans:
            kept.append(text[done:begin].to_pybytes())
            spans += 1
        done = max(done, end)
    kept = b"".join([*kept, text[done:].to_pybytes()])
    return kept, len(text), len(text) - len(kept), spans


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur elsewhere."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
