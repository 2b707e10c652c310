"""Link tool calls in chats to their results and write them as canonical JSON.

An assistant message may hold ``{"tool_calls": [{"id", "name", "arguments"}]}``,
and a tool message ``{"tool_call_id", "content"}``. A string ``{{id}}`` in the
arguments stands for the result of another call of the same chat.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:string>"
KEY = ["conv_id", "call_id"]
TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "array": list, "object": dict, "null": type(None)}


def problem_of(value: object, schema: dict, at: str = "arguments") -> str | None:
    """First way in which a value breaks a JSON schema of types, enums, required properties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if isinstance(value, dict):
        if missing := [k for k in schema.get("required", []) if k not in value]:
            return f"{at}.{missing[0]} is missing"
        parts = [(f"{at}.{k}", v, schema.get("properties", {}).get(k, {})) for k, v in value.items()]
    else:
        parts = [(f"{at}[{i}]", v, schema.get("items", {})) for i, v in enumerate(value)] if isinstance(value, list) else []
    return next((p for where, v, s in parts if (p := problem_of(v, s, where))), None)


def topological_steps(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """Number each call by the longest chain of calls it waits for; calls in a cycle get null.

    ``needs`` has a row ``conv_id``, ``call_id``, ``needed`` for each reference.
    A round settles all calls whose references are settled, so there are as
    many rounds as the longest chain has calls.
    """
    waiting, settled, step = calls.select(*KEY).distinct().checkpoint(), None, 0
    while True:
        blocked = needs.join(waiting.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi").select(*KEY).distinct().checkpoint()
        ready = waiting.join(blocked, KEY, "left_anti").withColumn("step", F.lit(step))
        rest = waiting.join(blocked, KEY, "left_semi").checkpoint()
        settled = ready if settled is None else settled.union(ready)
        if rest.isEmpty():
            return settled
        if rest.count() == waiting.count():
            return settled.union(rest.withColumn("step", F.lit(None).cast("int")))
        waiting, step = rest, step + 1


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call in ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``call_id``, ``turn``, ``step`` (calls of a chat in this
    order find their references ready), ``problem`` (null for a valid call) and
    ``json``: arguments, id, name and result with sorted keys. The first message
    counts if an id occurs twice. A call without a result has result null, and
    results without a call, null ids and other messages are left out.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    said = messages.select("conv_id", "turn", "role", "text")
    call = F.explode(F.from_json("text", CALLS)["tool_calls"]).alias("call")
    calls = (
        said.where("role = 'assistant'").select("conv_id", "turn", call)
        .where("call.id is not null")
        .groupBy("conv_id", F.col("call.id").alias("call_id"))
        .agg(F.min(F.struct("turn", "call.name", "call.arguments")).alias("first"))
        .select(*KEY, "first.*").checkpoint()
    )
    result = F.from_json("text", RESULT)
    results = (
        said.where("role = 'tool'").select("conv_id", "turn", result.alias("r"))
        .groupBy("conv_id", F.col("r.tool_call_id").alias("call_id"))
        .agg(F.min(F.struct("turn", "r.content"))["content"].alias("result"))
    )
    referred = F.explode(F.regexp_extract_all("arguments", F.lit(r"\{\{([^{}]+)\}\}"), F.lit(1))).alias("needed")
    steps = topological_steps(calls, calls.select(*KEY, referred).distinct())
    linked = calls.join(results, KEY, "left").join(steps, KEY).select(*KEY, "turn", "step", "name", "arguments", "result")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checked = [_checked(r, schemas) for r in batch.select(["call_id", "name", "arguments", "result"]).to_pylist()]
            columns = [pa.array([c[i] for c in checked], pa.string()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], names=[*batch.schema.names[:4], "problem", "json"])

    return linked.mapInArrow(write, linked.select(*KEY, "turn", "step", F.lit(None).cast("string").alias("problem"), F.lit(None).cast("string").alias("json")).schema)


def _checked(call: dict, schemas: dict[str, dict]) -> tuple[str | None, str]:
    """What is wrong with a call, and its canonical JSON.

    Arguments stay a string if they cannot be read, or not be written again:
    numbers that JSON does not have, half of a character pair, endless nesting.
    """
    record = {"id": call["call_id"], "name": call["name"], "result": call["result"]}
    try:
        arguments = json.loads(call["arguments"] or "{}")
        written = _canonical(record | {"arguments": arguments})
        problem = problem_of(arguments, schemas[call["name"]]) if call["name"] in schemas else f"no tool is called {call['name']}"
    except (ValueError, RecursionError):
        return "arguments are not JSON", _canonical(record | {"arguments": call["arguments"]})
    return problem, written


def _canonical(record: dict) -> str:
    text = json.dumps(record, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    # Half of a character pair is no text.
    text.encode()
    return text
