"""Rule-based customer segments from R, F and M scores (1 to 5 each).

A customer gets the first segment whose rule matches, else ``Others``. With
s = r + f + m, a test on the composite score (r + f + m) / 3 is an integer test
on s. The rules assume five score buckets. Rule 8 hides rule 9 and rule 7 hides
rule 11, so those two never fire with the default order; the order is kept
because it is the documented behaviour, and callers may pass their own rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Callable[[Column, Column, Column, Column], Column]]

# Default segment rules in priority order: (name, predicate on r, f, m, s).
DEFAULT_SEGMENT_RULES: list[Rule] = [
    ("Champions", lambda r, f, m, s: (r >= 4) & (f >= 4)),
    ("Loyal Customers", lambda r, f, m, s: (f >= 3) & (s >= 9)),
    ("Potential Loyalists", lambda r, f, m, s: (r >= 3) & (f <= 3) & (m >= 3)),
    ("Recent Customers", lambda r, f, m, s: (r >= 4) & (f <= 2)),
    ("Promising", lambda r, f, m, s: (r >= 3) & (f <= 2)),
    ("Need Attention", lambda r, f, m, s: (r <= 3) & (f <= 3) & (s >= 8)),
    ("About to Sleep", lambda r, f, m, s: (r <= 3) & (f <= 2) & (m <= 3)),
    ("At Risk", lambda r, f, m, s: (r <= 2) & (f >= 3)),
    ("Can't Lose Them", lambda r, f, m, s: (r <= 2) & (f >= 4)),
    ("Hibernating", lambda r, f, m, s: (r <= 2) & (f <= 2)),
    ("Lost", lambda r, f, m, s: s <= 4),
]
DEFAULT_SEGMENT = "Others"


def segment_column(
    r: Column,
    f: Column,
    m: Column,
    rules: Sequence[Rule] = DEFAULT_SEGMENT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> Column:
    """Fold ordered rules into one CASE expression."""
    s = r + f + m
    expr = None
    for name, predicate in rules:
        cond = F.coalesce(predicate(r, f, m, s), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
