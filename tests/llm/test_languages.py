"""The recurrent network's gradients, and language identification on made-up words."""

import numpy as np

from tillroll.llm import byte_rnn, language_id

NORTH, SOUTH = "skov bjerg fjord nat ild sten".split(), "cielo mare luna casa fiore vento".split()


def documents(n: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    return [(i, " ".join(rng.choice(words, 30)), lang) for i in range(n) for words, lang in [((NORTH, "n"), (SOUTH, "s"))[i % 2]]]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    hidden, n = 3, 2
    params = {f"f.{k}": rng.normal(0, 0.5, shape) for k, shape in (("table", (4, 256, 2 * hidden)), ("gate", (hidden, hidden)), ("cand", (hidden, hidden)))}
    by_step = byte_rnn._by_step(rng.integers(0, 256, (n, byte_rnn.WINDOW)).astype(np.uint8))
    weight = rng.normal(size=(byte_rnn.STEPS, n, hidden))
    loss = lambda: float((byte_rnn._run(params, "f", by_step)[0][1:] * weight).sum())
    grads = byte_rnn._backpropagate(params, "f", by_step, byte_rnn._run(params, "f", by_step), weight)
    for name in ("f.gate", "f.cand"):
        params[name][1, 2] += 0.02
        high = loss()
        params[name][1, 2] -= 0.04
        low = loss()
        params[name][1, 2] += 0.02
        assert np.isclose((high - low) / 0.04, grads[name][1, 2], rtol=0.05, atol=0.02)


def test_held_out_accuracy_and_odd_rows(spark):
    known = spark.createDataFrame(documents(120), "doc_id long, text string, lang string")
    model = language_id.train_language_model(known, per_language=40)
    new = [(1000 + i, text, lang, "mine") for i, text, lang in documents(160)[120:]]
    odd = [(1, None, "x", "a"), (2, "", "x", "a"), (3, "12 34 !?", "x", "a"), (3, "12 34 !?", "x", "a"), (4, "cielo " * 20_000, "s", "a")]
    found = language_id.identify(spark.createDataFrame(new + odd, "doc_id long, text string, lang string, score string"), model).collect()
    assert len(found) == len(new) + len(odd)
    assert all(r.lang_pred == r.lang for r in found if r.doc_id >= 1000 or r.doc_id == 4)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id in (1, 2, 3)] == [("und", 0.0)] * 4


def test_no_labels_no_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.train_language_model(docs)).first().lang_pred == "und"


def test_documents_without_a_language_go_and_missing_ones_are_filled_in(spark):
    rows = [(*r, "mine") for r in documents(120)]
    new = [(500, rows[0][1], None, "mine"), (501, rows[1][1], None, "mine"), (502, "12 34", "n", "mine"), (503, None, "n", "mine"), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows + new, "doc_id long, text string, lang string, score string")
    kept = language_id.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    filled = [(500, rows[0][1], "n", "mine"), (501, rows[1][1], "s", "mine"), new[-1]]
    assert sorted(map(tuple, kept.collect())) == sorted(rows + filled)
