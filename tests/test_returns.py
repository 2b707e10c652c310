"""Cancelled goods against a plain stack of purchases, in the tables and in made-up corner cases."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from tillroll.operators import returns
from tillroll.plans.returns import net_sales
from tillroll.sources.tables import INVOICE_LINE_SCHEMA, line_arrivals


def by_hand(lines) -> tuple[dict, dict]:
    """Units returned of each purchase, and cancelled units without one."""
    moves = defaultdict(int)
    for no, code, _, quantity, time, price, customer, _ in {tuple(r) for r in lines}:
        cancels = bool(no and no.startswith("C"))
        if quantity and (quantity < 0 if cancels else customer is not None and quantity > 0 and price and price > 0):
            moves[customer, no, code, price, time] += quantity
    returned, left = {k: 0 for k, n in moves.items() if n > 0}, {}
    stacks = defaultdict(list)
    whole = [k for k in moves if None not in k]
    for key in sorted(whole, key=lambda k: (k[4], moves[k] < 0, k[1])):
        customer, _, code, price, _ = key
        stack, units = stacks[customer, code, price], moves[key]
        if units > 0:
            stack.append([key, units])
            continue
        while units and stack:
            taken = min(-units, stack[-1][1])
            returned[stack[-1][0]] += taken
            stack[-1][1] -= taken
            units += taken
            if not stack[-1][1]:
                stack.pop()
        left[key] = -units
    left |= {k: -n for k, n in moves.items() if n < 0 and None in k}
    return returned, {k: n for k, n in left.items() if n}


def check(lines) -> int:
    matched = returns.match_returns(returns.stock_moves(lines)).cache()
    returned, left = by_hand(lines.collect())
    assert {tuple(r)[:5]: r.returned for r in returns.net_purchases(matched).collect()} == returned
    assert {tuple(r)[:5]: r.units for r in returns.unmatched_returns(matched).collect()} == left
    return sum(returned.values())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
def test_returns_match_a_plain_stack(spark, tables_dirs, dataset):
    assert check(line_arrivals(spark, tables_dirs[dataset])) > 0


def test_many_purchases_and_returns_of_one_product(spark):
    # Invented: one customer buys and returns one product several times an hour, over a few days.
    start, price = dt.datetime(2025, 3, 1), Decimal("2.500")
    rows = []
    for i in range(600):
        cancels = i * 7919 % 5 < 2
        units = i * 104729 % 11 + 1
        time = start + dt.timedelta(hours=i // 6)
        rows.append((f"{'C' * cancels}{1000 + i * 31 % 600}", "A", None, -units if cancels else units, time, price, 1, None))
    rows += [(None, "A", None, 5, start, price, 1, None), ("C1", "A", None, -5, None, price, 1, None), ("C2", None, None, -1, start, price, None, None)]
    assert check(spark.createDataFrame(rows + rows[:50], INVOICE_LINE_SCHEMA)) > 500
    assert check(spark.createDataFrame([], INVOICE_LINE_SCHEMA)) == 0


def test_the_job_writes_what_customers_kept(spark, tables_dirs, tmp_path):
    purchases = net_sales(spark, tables_dirs["sf0.001"], str(tmp_path))
    kept = purchases.where("returned < sold").groupBy("customer_id").agg({"net_amount": "sum"})
    customers = spark.read.parquet(f"{tmp_path}/net_sales/*/customers").select("customer_id", "monetary")
    # Customers whose every purchase lacks a date are in no customer table.
    assert customers.exceptAll(kept).isEmpty() and customers.count() > 0
    assert not spark.read.parquet(f"{tmp_path}/net_sales/*/unmatched_returns").isEmpty()
