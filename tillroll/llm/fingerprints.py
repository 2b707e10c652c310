"""Document fingerprints (SimHash over weighted words) and search within a Hamming radius.

Everything here is DataFrame expressions. Each word's 128 hash bits vote for or
against the same bits of the fingerprint, with the square of the word's length
as weight: long words are rare and tell texts apart, short ones do not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table
from tillroll.operators.ordering import with_position

HALVES = ["high", "low"]
BITS = 128
# Longest word length that adds weight; keeps two vote counts in one long for texts of up to 8 million words.
LONGEST = 16
PAIR = 0x100000001
# Near copies lie within this many bits: 96 of 100 texts with one word changed, and 92 with one word in a hundred.
RADIUS = 9
# Tasks that share the documents of one fingerprint, as copies may make up much of a table.
SHARES = 16


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``keys`` and the fingerprint ``high``, ``low`` of each row's ``text``.

    ``keys`` identify a row. Words are split at white space and lower-cased;
    a text without words, or a null one, has fingerprint zero.
    """
    # Outer, as an inner explode would split every text a second time to filter on the number of words.
    words = texts.select(*keys, F.explode_outer(F.split(F.lower("text"), r"\s+")).alias("word"))
    size = F.least(F.length("word"), F.lit(LONGEST)).cast("long")
    votes = words.select(
        *keys,
        F.coalesce(size * size, F.lit(0)).alias("weight"),
        F.xxhash64("word").alias("high"),
        F.xxhash64("word", F.lit(1)).alias("low"),
    )
    # Bits i and i + 32 are counted in the two halves of one long.
    counts = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"{h}{i}") for h in HALVES for i in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *counts)
    return counted.select(*keys, *[_majority(h).alias(h) for h in HALVES])


def _majority(half: str) -> Column:
    def bit(i: int) -> Column:
        votes = F.col(f"{half}{i % 32}")
        votes = F.shiftrightunsigned(votes, 32) if i >= 32 else votes.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.shiftleft((votes * 2 > F.col("weight")).cast("long"), i)

    return reduce(Column.bitwiseOR, map(bit, range(64)))


def distance(a: str, b: str) -> Column:
    """Number of differing bits between the fingerprints in columns ``a.high``, ``a.low`` and those of ``b``."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}{h}").bitwiseXOR(F.col(f"{b}{h}"))) for h in HALVES])


def _block(prefix: str, start: int, end: int) -> Column:
    """Bits ``start`` up to ``end`` of a fingerprint, fewer than 64 of them; bit 0 is the lowest of ``low``."""
    high, low = (F.col(f"{prefix}{h}") for h in HALVES)
    if start >= 64:
        bits = F.shiftrightunsigned(high, start - 64)
    elif end <= 64:
        bits = F.shiftrightunsigned(low, start)
    else:
        bits = F.shiftrightunsigned(low, start).bitwiseOR(F.shiftleft(high, 64 - start))
    return bits.bitwiseAND(F.lit((1 << end - start) - 1))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and a stored fingerprint that differ in at most ``radius`` bits.

    Both tables have distinct ``high``, ``low``. Fingerprints are cut into
    ``radius // 2 + 1`` blocks, and one table for each block has that block in
    front. Two fingerprints within the radius differ in at most one bit of some
    block, so each query looks there for its own block and for every block one
    bit away. A pair met in several tables is taken from the first. Returns
    ``q_high``, ``q_low``, ``high``, ``low`` and the distance ``bits``.
    """
    if not 0 <= radius <= 15:
        raise ValueError("blocks for more than 15 bits are too short to tell fingerprints apart")
    parts = max(radius // 2 + 1, 3)
    edges = [BITS * k // parts for k in range(parts + 1)]
    spans = list(zip(edges, edges[1:]))
    asked = queries.select(*[F.col(h).alias(f"q_{h}") for h in HALVES])
    looked_up = lambda start, end: F.array(*[_block("q_", start, end).bitwiseXOR(F.lit(flip)) for flip in [0, *(1 << i for i in range(end - start))]])
    asked = asked.select("*", F.posexplode(F.array(*[looked_up(*span) for span in spans])).alias("q_block", "keys"))
    asked = asked.select("q_high", "q_low", "q_block", F.explode("keys").alias("q_key"))
    table = prints.select(*HALVES, F.posexplode(F.array(*[_block("", *span) for span in spans])).alias("block", "key"))
    meets = lambda span: F.bit_count(_block("q_", *span).bitwiseXOR(_block("", *span))) <= 1
    first = reduce(lambda rest, k: F.when(meets(spans[k]), k).otherwise(rest), range(parts - 1, -1, -1), F.lit(parts))
    pairs = asked.join(
        table,
        (F.col("q_block") == F.col("block")) & (F.col("q_key") == F.col("key")) & (distance("q_", "") <= radius) & (first == F.col("block")),
    )
    return pairs.select("q_high", "q_low", *HALVES, distance("q_", "").alias("bits"))


def edited_texts(docs: DataFrame) -> DataFrame:
    """Pair each document with the next one and replace its last quarter by that one's beginning.

    Returns ``doc_id``, ``next_id``, ``n_chars``, ``text`` and ``edited``. The
    last document is followed by the first. Null texts count as empty, null ids
    are left out, and one row stays of those that repeat an id.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = with_position(docs.select("doc_id", F.length("text").alias("n_chars")), ["doc_id"]).checkpoint()
    n = order.count()
    if order.select("doc_id").distinct().count() < n:
        docs = docs.dropDuplicates(["doc_id"])
        order = with_position(docs.select("doc_id", F.length("text").alias("n_chars")), ["doc_id"]).checkpoint()
        n = order.count()
    following = order.select(F.col("doc_id").alias("next_id"), (F.pmod(F.col("position") - 2, F.lit(max(n, 1))) + 1).alias("position"))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    pairs = order.join(following, "position").select(F.col("doc_id").alias("to"), "next_id", "n_chars", moved.alias("moved"))
    heads = docs.join(pairs, docs["doc_id"] == pairs["next_id"]).select(
        "to", "next_id", "n_chars", "moved", F.substring("text", F.lit(1), F.col("moved")).alias("head")
    )
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - F.col("moved")), "head")
    return docs.join(heads, docs["doc_id"] == heads["to"]).select("doc_id", "next_id", "n_chars", "text", edited.alias("edited"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them.

    ``near_edited`` and ``near_next`` are the shares of equal bits with the
    edited text and with the next document. For every document whose id is
    divisible by 20, ``n_near`` counts the others within ``RADIUS`` bits.
    """
    pairs = edited_texts(docs)
    texts = pairs.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("version", "text"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "version"]
    prints = fingerprint_texts(texts, keys).checkpoint()
    own = prints.where("version = 0")
    changed = prints.where("version = 1").select("doc_id", *[F.col(h).alias(f"e_{h}") for h in HALVES])
    after = own.select(F.col("doc_id").alias("next_id"), *[F.col(h).alias(f"n_{h}") for h in HALVES])
    classes = own.groupBy(*HALVES).agg(F.count("*").alias("copies"), F.max(F.col("doc_id") % 20 == 0).alias("asked"))
    found = within_radius(classes.where("asked"), classes).join(classes, HALVES)
    near = found.groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg((F.sum("copies") - 1).alias("n_near"))
    near = near.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    own = own.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    text = lambda p: F.lower(F.concat(*[F.lpad(F.hex(f"{p}{h}"), 16, "0") for h in HALVES]))
    likeness = lambda p: 1 - distance("", p) / BITS
    return own.join(changed, "doc_id").join(after, "next_id").join(near, [*HALVES, "share"], "left").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        text("").alias("fingerprint"), text("e_").alias("edited_fingerprint"),
        likeness("e_").alias("near_edited"), likeness("n_").alias("near_next"),
        F.when(F.col("doc_id") % 20 == 0, F.col("n_near")).alias("n_near"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return edit_likeness(read_table(spark, tables_dir, "documents"))
