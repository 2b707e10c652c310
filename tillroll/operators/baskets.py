"""Products bought together, and offers that follow from them.

Only products in enough orders can form a pair in enough orders, so rare ones
are dropped before any pair is formed. An order's products are cut into blocks,
and every two blocks of an order make a row of their own: a very large order
becomes many rows of bounded size, which go to different tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

# Products of one block: two blocks make 65,536 pairs at most.
BLOCK = 256
# Pairs of some hundred bytes each that every executor may hold at once.
BROADCAST_PAIRS = 500_000


def order_products(clean: DataFrame) -> DataFrame:
    """Each product (stock_code) of each order (invoice_no) once; lines without either are left out."""
    return clean.where("invoice_no is not null and stock_code is not null").select("invoice_no", "stock_code").distinct()


def product_pairs(clean: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of products that at least one in ``one_in`` orders holds together.

    Returns stock_code_a < stock_code_b, the orders with both and with each, and
    ``lift``: how many times more often they meet than products bought
    independently would.
    """
    held = materialize(order_products(clean))
    total = held.agg(F.count_distinct("invoice_no")).first()[0]
    enough = F.col("orders") * F.lit(one_in) >= F.lit(total)
    # At most one_in times the mean number of products of an order, however many orders there are.
    common = F.broadcast(materialize(held.groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders")).where(enough)))
    baskets = held.join(common, "stock_code").groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
    starts = F.sequence(F.lit(1), F.size("codes"), F.lit(BLOCK))
    blocks = baskets.select("invoice_no", F.transform(starts, lambda i: F.slice("codes", i, BLOCK)).alias("blocks"))
    first = blocks.select("invoice_no", "blocks", F.posexplode("blocks").alias("i", "left"))
    rest = F.slice("blocks", F.col("i") + 1, F.size("blocks"))
    both = first.select("invoice_no", "i", "left", F.posexplode(rest).alias("j", "right")).repartition("invoice_no", "i", "j")
    pairs = (
        both.select(F.explode("left").alias("stock_code_a"), "right")
        .select("stock_code_a", F.explode("right").alias("stock_code_b"))
        .where("stock_code_a < stock_code_b")
        .groupBy("stock_code_a", "stock_code_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(enough)
    )
    for side in ("a", "b"):
        pairs = pairs.join(common.select(F.col("stock_code").alias(f"stock_code_{side}"), F.col("orders").alias(f"orders_{side}")), f"stock_code_{side}")
    lift = F.col("orders").cast("double") * F.lit(total) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("stock_code_a", "stock_code_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def cross_sell_offers(clean: DataFrame, pairs: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` products a customer has not bought that best go with one they have.

    ``score`` is the greatest share, over the customer's products, of orders
    with that product that also hold the offered one. Ties go by stock_code.
    """
    pairs = materialize(pairs)

    def partners(bought: str, offered: str) -> DataFrame:
        share = (F.col("orders") / F.col(f"orders_{bought}")).alias("score")
        return pairs.select(F.col(f"stock_code_{bought}").alias("bought"), F.col(f"stock_code_{offered}").alias("stock_code"), share)

    both_ways = partners("a", "b").union(partners("b", "a"))
    # A customer's row holds each product once, however often they bought it.
    # All that follows works within the customer's partition.
    customers = clean.where("customer_id is not null and stock_code is not null").groupBy("customer_id").agg(F.collect_set("stock_code").alias("codes"))
    if pairs.count() <= BROADCAST_PAIRS:
        return _offers_by_customer(customers, both_ways, most)
    offered = both_ways.groupBy("bought").agg(F.collect_list(F.struct("stock_code", "score")).alias("offers"))
    owned = F.array(F.struct(F.col("bought").alias("stock_code"), F.lit(None).cast("double").alias("score")))
    candidates = (
        customers.select("customer_id", F.explode("codes").alias("bought"))
        .join(offered, "bought")
        .select("customer_id", F.inline(F.concat(owned, "offers")))
        .groupBy("customer_id", "stock_code")
        .agg(F.max("score").alias("score"), F.bool_or(F.col("score").isNull()).alias("owned"))
        .where("not owned")
    )
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    ranked = candidates.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.select("customer_id", "rank", "stock_code", "score")


def _offers_by_customer(customers: DataFrame, partners: DataFrame, most: int) -> DataFrame:
    """Offers to each row of customer_id and codes, from partners that every task can hold.

    A customer's candidates are weighed where their products are, so they never
    become rows, of which there would be hundreds for each product bought.
    """
    known = partners.collect()
    codes = sorted({r.bought for r in known})
    number = {code: i for i, code in enumerate(codes)}
    known.sort(key=lambda r: number[r.bought])
    partner = np.array([number[r.stock_code] for r in known], dtype=np.int64)
    score = np.array([r.score for r in known], dtype=float)
    starts = np.searchsorted(np.array([number[r.bought] for r in known], dtype=np.int64), np.arange(len(codes) + 1))

    def offers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = pa.array(codes, pa.string())
        for batch in batches:
            held = batch.column("codes")
            bought = pc.fill_null(pc.index_in(held.flatten(), products), -1).to_numpy()
            ends = np.cumsum(held.value_lengths().to_numpy())
            at, picks = [], []
            for i, own in enumerate(np.split(bought, ends[:-1])):
                own = own[own >= 0]
                best = np.zeros(len(codes))
                for q in own:
                    # A product has each partner once.
                    there = partner[starts[q] : starts[q + 1]]
                    best[there] = np.maximum(best[there], score[starts[q] : starts[q + 1]])
                best[own] = 0
                found = np.flatnonzero(best)
                if len(found) > most:
                    found = found[best[found] >= np.partition(best[found], -most)[-most]]
                # Codes are numbered in order, and a stable sort keeps that order among ties.
                found = found[np.argsort(-best[found], kind="stable")][:most]
                at += [i] * len(found)
                picks += [(rank, j, best[j]) for rank, j in enumerate(found.tolist(), 1)]
            rank, j, value = zip(*picks) if picks else ((), (), ())
            columns = [batch.column("customer_id").take(pa.array(at, pa.int64())), pa.array(rank, pa.int32()), products.take(pa.array(j, pa.int64())), pa.array(value, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["customer_id", "rank", "stock_code", "score"])

    return customers.select(F.col("customer_id").cast("long"), "codes").mapInArrow(offers, "customer_id long, rank int, stock_code string, score double")
