"""Product pairs of very large orders, and offers that leave out what customers own."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from tillroll.operators import baskets

# Invented orders: one holds far more products than a block, the others repeat a few of them.
LARGE = [f"P{i:04d}" for i in range(600)]
ORDERS = {"big": LARGE, "one": LARGE[:3], "two": LARGE[1:4] + ["RARE"], "three": ["P0001", "P0599", "P0001"], None: ["P0001"]}


def lines(spark):
    rows = [(i % 3 + 1, order, code) for i, (order, codes) in enumerate(ORDERS.items()) for code in codes]
    return spark.createDataFrame([*rows, (1, "one", None)], "customer_id long, invoice_no string, stock_code string")


def expected_pairs(least: int) -> dict:
    held = [sorted(set(codes)) for order, codes in ORDERS.items() if order]
    met = Counter(pair for codes in held for pair in combinations(codes, 2))
    single = Counter(code for codes in held for code in codes)
    return {(a, b): (n, single[a], single[b], n * 4 / (single[a] * single[b])) for (a, b), n in met.items() if n >= least}


def test_pairs_of_a_very_large_order(spark):
    for one_in, least in [(1000, 1), (2, 2)]:
        found = {(r[0], r[1]): tuple(r[2:]) for r in baskets.product_pairs(lines(spark), one_in).collect()}
        assert found == expected_pairs(least)
    assert baskets.product_pairs(lines(spark).limit(0)).isEmpty()


def test_a_very_large_order_is_spread_over_tasks(spark):
    plan = baskets.product_pairs(lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(invoice_no" in plan and "REPARTITION_BY_COL" in plan


def test_offers_match_brute_force(spark, monkeypatch):
    sold = lines(spark)
    share = {}
    for (a, b), (n, with_a, with_b, _) in expected_pairs(2).items():
        share[a, b], share[b, a] = n / with_a, n / with_b
    owned = {}
    for r in sold.where("stock_code is not null").collect():
        owned.setdefault(r.customer_id, set()).add(r.stock_code)
    expected = []
    for customer, codes in owned.items():
        best = {}
        for (bought, offered), score in share.items():
            if bought in codes and offered not in codes:
                best[offered] = max(score, best.get(offered, 0))
        ranked = sorted(best.items(), key=lambda p: (-p[1], p[0]))[:5]
        expected += [(customer, i, *offer) for i, offer in enumerate(ranked, 1)]
    assert expected
    for limit in (baskets.BROADCAST_PAIRS, 0):
        monkeypatch.setattr(baskets, "BROADCAST_PAIRS", limit)
        found = baskets.cross_sell_offers(sold, baskets.product_pairs(sold, 2))
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_candidates_of_a_customer_never_become_rows(spark):
    sold = lines(spark)
    offers = baskets.cross_sell_offers(sold, baskets.product_pairs(sold, 2))
    assert "Generate" not in offers._jdf.queryExecution().executedPlan().toString()
    # Without any pair of products there is nothing to offer.
    assert baskets.cross_sell_offers(sold, baskets.product_pairs(sold.limit(0))).isEmpty()
