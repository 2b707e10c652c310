"""Near-duplicate groups, fingerprints and repeated strings against brute force."""

import hashlib
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, simhash_dedup, substrings
from tillroll.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, and odd ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    rows = []
    for i in range(0, 120, 4):
        words = [word() for _ in range(rng.randint(100, 300))]
        near = [*words]
        near[len(near) // 2] = "changed"
        rows += [(i, " ".join(words)), (i + 1, " ".join(near)), (i + 2, " ".join(words[:80] + ["x"] * 5)), (i + 3, word())]
    return [(*r, "own") for r in rows + [(200, None), (201, ""), (202, " \t\n"), (203, "É é" * 200), (203, "É é" * 200)]]


def reached(ids: list, linked) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four é five one two three four"
    words = "one two three four é five one two three four".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.text_fingerprint(text, 4) % 2**64 == expected
    assert simhash_dedup.text_fingerprint("A b", 4) % 2**64 == xxhash.xxh64_intdigest("a b", 42)


@pytest.mark.parametrize("most", [0, 2, 4])
def test_groups_match_brute_force(spark, most):
    rows = texts()
    prints = {i: simhash_dedup.text_fingerprint(t, 4) % 2**64 for i, t, _ in rows}
    expected = reached(sorted(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= most)
    found = simhash_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, most).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected


def fingerprint_table(spark, values: list[int]):
    return spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in enumerate(values)], "bits long, node long")


@pytest.mark.parametrize("limit", [3000, 30000])
def test_a_family_too_large_for_one_task_is_linked_alike(spark, monkeypatch, limit):
    rng = random.Random(9)
    base = rng.getrandbits(64)
    values = sorted({base ^ sum(1 << k for k in rng.sample(range(60), rng.randint(0, 9))) for _ in range(150)})
    monkeypatch.setattr(simhash_dedup, "CELL_VARIANTS", limit)
    split = []
    monkeypatch.setattr(simhash_dedup, "split_cells", lambda *a, cells=simhash_dedup.split_cells: split.append(1) or cells(*a))
    links = {(r.a, r.b) for r in simhash_dedup.link_fingerprints(fingerprint_table(spark, values), len(values), 4).collect()}
    near = lambda i, j: (values[i] ^ values[j]).bit_count() <= 4
    ids = list(range(len(values)))
    assert split
    assert reached(ids, lambda i, j: (j, i) in links or (i, j) in links) == reached(ids, near)


def test_unrelated_fingerprints_need_no_split(spark, monkeypatch):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(20_000)]
    values += [v ^ 1 << 5 ^ 1 << 63 ^ 1 << 40 for v in values[:50]]
    monkeypatch.setattr(simhash_dedup, "split_cells", lambda *_: pytest.fail("cells were split"))
    links = simhash_dedup.link_fingerprints(fingerprint_table(spark, values), len(values), 4).collect()
    assert {tuple(sorted(link)) for link in links} == {(i, 20_000 + i) for i in range(50)}


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(texts(), SCHEMA)
    kept = simhash_dedup.keep_one_of_each_group(spark, docs, "")
    groups = simhash_dedup.near_duplicates(docs, 4, 4).select("component_id").distinct()
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.component_id for r in groups.collect())
    assert kept.columns == docs.columns
    assert simhash_dedup.near_duplicates(docs.limit(0), 4, 4).isEmpty()


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain).collect()
    assert {r.node for r in found} == set(range(61)) and {r.component for r in found} == {0}


def test_repeated_strings_match_brute_force(spark):
    rows, length = texts(), 60
    data = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(b[i : i + length] for _, b in data for i in range(len(b) - length + 1))
    expected = Counter()
    for doc_id, b in data:
        gone = {k for i in range(len(b) - length + 1) if seen[b[i : i + length]] > 1 for k in range(i, i + length)}
        spans = sum(k - 1 not in gone for k in gone)
        expected[doc_id, bytes(c for k, c in enumerate(b) if k not in gone), len(b), len(gone), spans] += 1
    found = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA), length).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found) == expected


def test_edited_texts_and_their_likeness(spark):
    rows = sorted(dict((i, t or "") for i, t, _ in texts()).items())
    found = {r.doc_id: r for r in fingerprints.edit_likeness(spark.createDataFrame(texts(), SCHEMA)).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    apart = [found[i] for i in range(2, 120, 4)]
    assert sum(r.near_edited > r.near_next for r in apart) >= 0.9 * len(apart)
    assert found[200].fingerprint == found[201].fingerprint == "0" * 32
    bits = {i: int(r.fingerprint, 16) for i, r in found.items()}
    near = lambda i: sum((bits[i] ^ b).bit_count() <= fingerprints.RADIUS for b in bits.values()) - 1
    assert {i: r.n_near for i, r in found.items()} == {i: None if i % 20 else near(i) for i in found}


def test_radius_search_finds_every_pair(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(128) for _ in range(20)]
    values = sorted({b ^ sum(1 << k for k in rng.sample(range(128), n)) for b in base for n in range(6)})
    signed = lambda v: v - (v >> 63 << 64)
    prints = spark.createDataFrame([(signed(v >> 64), signed(v % 2**64)) for v in values], "high long, low long")
    found = [(r.q_high % 2**64 << 64 | r.q_low % 2**64, r.high % 2**64 << 64 | r.low % 2**64) for r in fingerprints.within_radius(prints, prints, 3).collect()]
    assert sorted(found) == sorted((a, b) for a in values for b in values if (a ^ b).bit_count() <= 3)


@pytest.mark.parametrize("radius", [2, 9, 15])
def test_every_fingerprint_within_the_radius_is_found_once(spark, radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(128) for _ in range(40)] + [0, 2**128 - 1]
    flipped = lambda v, n: v ^ sum(1 << k for k in rng.sample(range(128), n))
    values = sorted({flipped(v, n) for v in base for n in [0, *range(1, radius + 3)]})
    signed = lambda v: v - (v >> 63 << 64)
    prints = spark.createDataFrame([(signed(v >> 64), signed(v % 2**64)) for v in values], "high long, low long")
    joined = lambda high, low: high % 2**64 << 64 | low % 2**64
    found = [(joined(r.q_high, r.q_low), joined(r.high, r.low), r.bits) for r in fingerprints.within_radius(prints, prints, radius).collect()]
    near = [(v, w, (v ^ w).bit_count()) for v in values for w in values if (v ^ w).bit_count() <= radius]
    assert sorted(found) == near


def test_the_radius_holds_nine_of_ten_copies_with_one_changed_word(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(2000)]
    rows = []
    for i in range(200):
        text = rng.choices(words, k=rng.randint(80, 400))
        changed = [*text]
        changed[rng.randrange(len(text))] = "altered"
        rows.append((i, " ".join(text), " ".join(changed)))
    copies = spark.createDataFrame(rows, "doc_id long, text string, changed string")
    own = fingerprints.fingerprint_texts(copies, ["doc_id"])
    changed = fingerprints.fingerprint_texts(copies.select("doc_id", F.col("changed").alias("text")), ["doc_id"])
    changed = changed.select("doc_id", *[F.col(h).alias(f"c_{h}") for h in fingerprints.HALVES])
    near = own.join(changed, "doc_id").where(fingerprints.distance("", "c_") <= fingerprints.RADIUS)
    assert near.count() >= 180
