"""Packing, page text and tool calls."""

import json
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import html_text, packing, tool_calls
from tillroll.llm.tables import blocks


def test_plan_places_every_piece_within_capacity():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 50): rng.randint(1, 40) for _ in range(rng.randint(1, 12))}
        used = defaultdict(int)
        for lengths, bins in packing.plan_bins(counts, 50):
            assert sum(lengths) <= 50
            for length in lengths:
                used[length] += bins
        assert used == counts


def test_packed_pieces_are_whole_and_gapless(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["Don't stop, É́cole ΣΑΣ it's 12.5%", "a b c\x1cd", "İstanbul ß ŉ end.", "<|endoftext|> x", "word, " * 900, "", None, None]
    rows = list(enumerate(odd)) + [(len(odd), odd[0]), (0, odd[0])]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path, capacity=64).collect()
    whole, expected = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(doc_id, k // 64, k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64)]
    assert sorted(r[:5] for r in map(tuple, found)) == sorted(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64


def test_page_text_keeps_structure_and_leaves_out_what_is_hidden():
    page = (
        "<title>no</title><p>One<p>Two <b>bo</b>ld!<ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>N<tr><td>Al<td>12</table>"
        "<div style='display: none'>no</div><p hidden>no</p><pre>a  b\n c</pre>5 &lt; 6<script>no</script>"
    )
    assert html_text.visible_text(page) == "One\n\nTwo bold!\n\n- a\n- b\n  1. x\n  2. y\n\nName | N\nAl   | 12\n\na  b\n c\n\n5 < 6"
    assert html_text.visible_text("</p></td><td>x" + "<div>" * 3000 + "deep") == "x\ndeep"


def test_an_open_head_ends_where_the_page_begins():
    assert html_text.visible_text("<html><head><meta charset=utf-8><title>no</title><style>no</style><body><p>One<p>Two") == "One\n\nTwo"
    assert html_text.visible_text("<head><title>no</title><p>One") == html_text.visible_text("<head><title>no</title> One") == "One"
    assert html_text.visible_text("<head><template><p>no</p></template><noscript><p>no</p></noscript></head>One") == "One"


def test_cells_keep_the_lines_of_their_blocks():
    inner = "<table><tr><td>x<td>y<tr><td>1<td>2</table>"
    page = f"<table><tr><td>Menu<td><p>One<p>Two<ul><li>a<li>b</ul><pre>p\n  q</pre>{inner}<tr><td><p>k</p><td>v<br>w</table>end"
    assert html_text.visible_text(page) == "Menu\n\nOne\n\nTwo\n\n- a\n- b\n\np\n  q\n\nx | y\n1 | 2\n\nk    | v w\n\nend"


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a", "t"), (1, "<p>a", "t"), (2, None, "t"), (3, "", None)], "page_id long, html string, text string")
    assert sorted(map(tuple, html_text.extract_text(pages).collect())) == [(1, "a"), (1, "a"), (2, ""), (3, "")]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Invented chat turns.
    call = lambda *calls: json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in calls]})
    turns = [
        (1, 0, "assistant", call(("b", "add", '{"y": 2, "x": "{{a}}"}'), ("a", "add", '{"x": 1}'))),
        (1, 1, "tool", '{"tool_call_id": "a", "content": "3"}'),
        (1, 2, "assistant", call(("c", "sub", "{}"), ("d", "add", "no json"), ("e", "add", '{"x": "{{f}}"}'), ("f", "add", '{"x": "{{e}}"}'))),
        (1, 3, "tool", "not json"), (1, 4, "user", None), (None, 0, None, None), (1, 0, "assistant", call(("a", "add", '{"x": 1}'))),
    ]
    schema = {"type": "object", "required": ["x"], "properties": {"y": {"type": "string"}}}
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(table, {"add": schema}).collect()}
    assert {k: r.step for k, r in found.items()} == {"a": 0, "b": 1, "c": 0, "d": 0, "e": None, "f": None}
    assert found["a"].json == '{"arguments":{"x":1},"id":"a","name":"add","result":"3"}' and found["a"].problem is None
    assert [found[k].problem for k in "bcd"] == ["arguments.y is not of type string", "no tool is called sub", "arguments are not JSON"]
    assert tool_calls.link_tool_calls(table.limit(0), {}).isEmpty()


def test_odd_arguments_are_kept_as_text():
    schema = {"properties": {"x": {"type": ["string", "null"]}}}
    # Invented arguments: half a character pair, numbers that JSON lacks, and endless nesting.
    for odd in ['{"x": "\\ud800"}', '{"x": NaN}', '{"x": 1e999}', "[" * 100_000, '{"x": ' + "9" * 5000 + "}"]:
        problem, written = tool_calls._checked({"call_id": "a", "name": "add", "arguments": odd, "result": None}, {"add": schema})
        assert problem == "arguments are not JSON" and json.loads(written)["arguments"] == odd
    assert tool_calls.problem_of({"x": None}, schema) is None
    assert tool_calls.problem_of({"x": True}, schema) == "arguments.x is not of type string or null"


def test_time_for_unclosed_tags_grows_with_the_page():
    def seconds(n: int) -> float:
        start = time.process_time()
        assert html_text.visible_text("<b>a <ul><li>" * n).count("a") == n
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 24 * max(seconds(2_000), 0.01)


def test_large_batches_are_worked_on_in_parts():
    sizes = [3, 0, 4, 9, 1, 30, 2, 2]
    batch = pa.RecordBatch.from_pydict({"bytes": [b"x" * n for n in sizes]})
    parts = [part.column(0).to_pylist() for part in blocks(batch, "bytes", 10)]
    assert [len(b) for part in parts for b in part] == sizes and len(parts) > 3
    assert all(sum(map(len, part[1:])) < 10 for part in parts)
    assert not list(blocks(batch.slice(0, 0), "bytes", 10))


def test_stages_get_long_texts_in_small_batches(spark, tmp_path, monkeypatch):
    def batch_sizes(_, docs, __):
        return docs.mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long")

    texts = spark.range(0, 300, numPartitions=1).selectExpr("id as doc_id", "repeat('word ', 20000) as text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", batch_sizes)])
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    sizes = [r.size for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(sizes) > 300 * 100_000 and max(sizes) < 8 << 20
    assert spark.conf.get(setting) == before
