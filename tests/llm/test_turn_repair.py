"""Repairs of made-up conversations against a search of all edits."""

import hashlib
from functools import lru_cache
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import turn_repair

FAULTS = [None, None, None, "blank", "duplicate", "truncated"]


# Where the roles made so far can go on, and where they may end.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "ua", ("ua", "u"): "u"}


def searched(turns: list) -> tuple[int, str]:
    """Cheapest edits by trying every edit of every turn, with up to two insertions in every gap."""

    @lru_cache(None)
    def best(at: int, made: str, inserted: int) -> tuple[int, str]:
        tried = []
        if inserted < 2:
            tried += [(3, "I", at, role, inserted + 1) for role in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            tried.append((4, "D", at + 1, None, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                tried += [(extra, "K", at + 1, initial, 0)] + [(3 + extra, "R", at + 1, role, 0) for role in "ua"]
        found = [(0, "")] if at == len(turns) and made in ("", "ua") else []
        for price, letter, after, role, n in tried:
            if role is None or (made, role) in NEXT:
                cost, audit = best(after, made if role is None else NEXT[made, role], n)
                found.append((price + cost, letter + audit))
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s", "u", "a", " "]), st.sampled_from(FAULTS)), max_size=9))
def test_edits_are_the_cheapest(turns):
    assert turn_repair.cheapest_edits(turns) == searched(turns)


# Invented conversations with every fault, null fields and repeated rows.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!  "), (1, 5, "user", "Bye"),
    (2, None, None, None), (2, None, "assistant", "Why?"), (2, 3, "user", "So."), (3, 0, "user", " \x0b "),
    (4, 7, "user", "One."), (4, 8, "assistant", "Two."), (4, 9, "tool", "Three."), (4, 10, "assistant", "Four\u2028"),
]


PLANS = {
    1: (2, 0, 1, 1, 1, 8, "KKDKD"), 2: (0, 1, 0, 0, 1, 10, "DIKKI"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 1, 2, 6, "KKRK"),
}
REPAIRED = {
    1: "system:Be kind.|user:Hi.|assistant:Hello!  ", 2: "user:|assistant:Why?|user:So.|assistant:",
    4: "user:One.|assistant:Two.|user:Three.|assistant:Four\u2028",
}


def test_repaired_turns_follow_the_plan(spark):
    turns = spark.createDataFrame([(*t, "own") for t in TURNS], "conv_id long, turn long, role string, text string, fault string")
    repairs, repaired = turn_repair.repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in repairs.collect()} == PLANS
    rows = sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place))
    assert {k: "|".join(f"{r.role}:{r.text}" for r in own) for k, own in groupby(rows, lambda r: r.conv_id)} == REPAIRED
    expected = {k: hashlib.sha256(text.replace("|", "\n").encode()).hexdigest() for k, text in REPAIRED.items()}
    assert {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(repaired).collect()} == expected
    assert turn_repair.repair_conversations(turns.limit(0))[0].isEmpty()


def test_a_very_long_conversation():
    cost, audit = turn_repair.cheapest_edits([("u", None), ("a", None), ("a", "duplicate")] * 20_000)
    assert (cost, audit) == (80_000, "KKD" * 20_000)
