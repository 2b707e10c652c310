"""Groups by shared shingles against brute force over all pairs."""

import random

import numpy as np
import pytest

from tests.llm.test_duplicates import reached, texts
from tillroll.llm import minhash_dedup


def shingle_sets(rows: list, width: int) -> dict:
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    return sets


def similar(sets: dict, percent: int = 80):
    return lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])


def chains() -> list[tuple]:
    """Made-up texts that drift from word to word: each is like its neighbours, the ends are not alike."""
    rng = random.Random(6)
    rows = []
    for family in range(8):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for _ in range(25):
            words[rng.randrange(60)] = f"w{rng.randrange(10**6)}"
            rows.append((1000 + rng.randrange(2**40), " ".join(words), "own"))
    return rows


@pytest.mark.parametrize("rows,width", [(texts(), 2), (texts(), 5), (chains(), 2)], ids=["copies", "five words", "chains"])
def test_groups_match_brute_force(spark, monkeypatch, rows, width):
    monkeypatch.setattr(minhash_dedup, "PASSING", 3)
    monkeypatch.setattr(minhash_dedup, "HELD", 2)
    sets = shingle_sets(rows, width)
    expected = reached(sorted(sets), similar(sets))
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, size string"), width).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_signature_values_agree_as_often_as_shingles_are_shared():
    rng = np.random.default_rng(1)
    same = []
    for _ in range(300):
        pool = np.sort(rng.integers(0, 2**64, 100, np.uint64))
        a, b = (minhash_dedup.band_keys(np.sort(np.delete(pool, drop))) for drop in (slice(0, 5), slice(95, 100)))
        same.append((a == b).mean())
    # 90 of 100 shared: a band of six equal values is as likely as 0.9 ** 6.
    assert np.mean(same) == pytest.approx(0.9**6, abs=0.05)


def test_no_documents_and_rows_without_id(spark):
    rows = [(None, "a b c", 1), (3, "a b c", 1), (2, "A  b\tC", 1), (3, "other words", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    assert minhash_dedup.near_duplicates(docs.limit(0)).isEmpty()
    found = {tuple(r) for r in minhash_dedup.near_duplicates(docs, 2).collect()}
    assert found == {(None, 2, None), (3, 2, 2), (2, 2, 2), (3, 1, 3)}
