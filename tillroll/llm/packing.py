"""Pack tokenised documents into training sequences of a fixed length.

Bins are planned over how many pieces there are of each length, at most one
number per length, so the plan does not grow with the corpus. Spark then deals
the pieces to the planned places by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import blocks, read_table
from tillroll.llm.word_tokens import WordTokenizer
from tillroll.session import ensure_checkpoint_dir

SEPARATOR = 0
# Text bytes tokenised at once; their words and ids take several times as much.
BLOCK_BYTES = 1 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Tokenise every text, end it with the separator and cut what exceeds ``capacity`` tokens.

    ``task`` and ``nth`` number the pieces of each length within their task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.shared(tokenizer_file)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in blocks(batch, 1, BLOCK_BYTES):
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1))):
                    ids = np.append(ids, np.uint32(SEPARATOR)).astype("<u4", copy=False)
                    for piece, at in enumerate(range(0, len(ids), capacity)):
                        own = ids[at : at + capacity]
                        rows.append((doc_id, piece, at, len(own), zlib.crc32(own.tobytes()), task, int(seen[len(own)])))
                        seen[len(own)] += 1
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = [c.split()[0] for c in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Best-two-fit over length counts: (lengths in a bin, number of such bins) for all pieces.

    A bin takes the longest remaining piece that fits until none does. If it is
    not full, its shortest piece makes way for two remaining ones that fill the
    widened gap more tightly. A bin is repeated while its lengths last.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        room, lengths = capacity, []
        while room and (fits := np.flatnonzero(left[: room + 1])).size:
            lengths.append(int(fits[-1]))
            left[lengths[-1]] -= 1
            room -= lengths[-1]
        if room and len(lengths) > 1 and (pair := _tighter_pair(left, room + lengths[-1], lengths[-1])):
            left[lengths.pop()] += 1
            lengths += pair
            left[list(pair)] -= 1 if pair[0] != pair[1] else 2
        kinds, uses = np.unique(lengths, return_counts=True)
        again = int((left[kinds] // uses).min())
        left[kinds] -= again * uses
        plan.append((lengths, again + 1))
    return plan


def _tighter_pair(left: np.ndarray, gap: int, filled: int) -> tuple[int, int] | None:
    """The two remaining lengths with the largest sum above ``filled`` and at most ``gap``."""
    present = np.flatnonzero(left[: gap + 1])
    if not present.size:
        return None
    # Longest partner of each length; a length with one piece left pairs with the next shorter one.
    at = np.searchsorted(present, gap - present, "right") - 1
    at -= (at == np.arange(len(present))) & (left[present] < 2)
    total = np.where(at >= 0, present + present[at], 0)
    best = int(total.argmax())
    return (int(present[best]), int(present[at[best]])) if total[best] > filled else None


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. A null or empty text is one separator; rows
    that repeat a ``doc_id`` are packed each; no documents give no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = cut_pieces(docs, tokenizer_file, capacity).checkpoint()
    per_task = pieces.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranked = pieces.join(per_task.select("length", "task", before.alias("before")), ["length", "task"])
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places, used, sequences = [], dict.fromkeys(counts, 0), 0
    for lengths, bins in plan_bins(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + bins, sequences - used[length], offset))
            used[length] += bins
            offset += length
        sequences += bins
    # At most a few rows for each length up to the capacity, however large the corpus.
    planned = spark.createDataFrame(places, "length long, low long, high long, shift long, offset long")
    rank = F.col("before") + F.col("nth")
    return (
        ranked.withColumn("rank", rank)
        .join(F.broadcast(planned), "length")
        .where("rank >= low and rank < high")
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens from all documents."""
    return pack_sequences(spark, read_table(spark, tables_dir, "documents"), tables_dir)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack ``docs`` with the lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
