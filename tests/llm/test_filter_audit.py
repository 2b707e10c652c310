"""Filter interactions against a simulation of every order."""

import random
from itertools import permutations

from tillroll.llm import filter_audit


def made_up_documents() -> tuple[list, list]:
    rng = random.Random(4)
    texts = [None, "", "É" * 40, "short", "A" * 10 + "b" * 300, "# x"]
    for _ in range(40):
        words = [rng.choice(["Über", "alpha", "BETA", "x|y"][: rng.randint(1, 4)]) + str(rng.randrange(rng.choice([3, 500]))) for _ in range(rng.choice([5, 199, 200, 260]))]
        texts.append(rng.choice([" ", "\t", "\x0b"]).join(words))
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "own") for i in rng.sample(range(1000), 150)]
    labels = [(i, rng.randint(0, 1), rng.choice([0, 1, None]), "own") for i, *_ in docs[::2]] + [(5000, 1, 1, "own")]
    return docs, labels


def simulated(docs: list, labels: list) -> list[tuple]:
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    failed = {}
    for i, text, *_ in docs:
        text = text or ""
        words = text.encode().split()
        failed[i] = {
            letter
            for letter, bad in zip("ABCDE", [
                len(words) < 200,
                len(set(words)) * 2 < len(words),
                100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                any(c in "#$%&*|" for c in text),
                any((other or "") == text and j < i for j, other, *_ in docs),
            ]) if bad
        }
    rows = []
    for part in {lang or "" for _, _, lang, _ in docs}:
        mine = [i for i, _, lang, _ in docs if (lang or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        found = []
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in failed[i]]
                fails = [i for i in mine if letter in failed[i]]
                left = [i for i in left if i not in gone]
                removals[letter] += len(gone)
                alone = sum(failed[i] == {letter} for i in mine)
                found.append((part, "".join(order), step, len(left), len(gone), len(fails) - sum(i in gone for i in fails), alone, len(good & {*gone}), len(toxic & {*gone})))
        # Documents that fail the filter and went in an earlier step.
        rows += [(*r, removals[r[1][r[2] - 1]]) for r in found]
    return rows


def test_every_order_matches_a_simulation(spark):
    docs, labels = made_up_documents()
    tables = (spark.createDataFrame(docs, "doc_id long, text string, lang string, part string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string"))
    found = filter_audit.interactions(filter_audit.failure_counts(*tables))
    assert sorted(map(tuple, found.collect())) == sorted(simulated(docs, labels))
    assert filter_audit.interactions(filter_audit.failure_counts(tables[0].limit(0), tables[1])).isEmpty()


def test_each_filter_has_one_edge_per_step_of_every_order():
    edges = filter_audit.lattice_edges(5)
    assert len(edges) == 80
    assert all(sum(n for _, f, n in edges if f == own) == 120 for own in range(5))
