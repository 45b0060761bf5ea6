"""Join tool calls of chats with their results, in an order in which they can run.

Calls and results meet by identifier. A call may take another call's result as an
argument, written ``{"$result": "<call id>"}``, and then comes after it. Arguments are
checked against the tool's schema, and each exchange becomes one line of canonical JSON.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postguard.session import shared_dir

KEY = ["conv_id", "call_id"]
_TYPES = {
    "string": str, "boolean": bool, "integer": int, "number": (int, float), "array": list, "object": dict, "null": type(None),
}


#: Keywords of a schema that say nothing about which values are right.
_REMARKS = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "$schema", "$id", "$comment"}
_LIMITS = {
    "enum": lambda value, allowed: value in allowed,
    "const": lambda value, only: value == only,
    "minimum": lambda value, least: not _is(value, "number") or value >= least,
    "maximum": lambda value, most: not _is(value, "number") or value <= most,
    "exclusiveMinimum": lambda value, least: not _is(value, "number") or value > least,
    "exclusiveMaximum": lambda value, most: not _is(value, "number") or value < most,
    "minLength": lambda value, least: not isinstance(value, str) or len(value) >= least,
    "maxLength": lambda value, most: not isinstance(value, str) or len(value) <= most,
    "pattern": lambda value, pattern: not isinstance(value, str) or re.search(pattern, value) is not None,
    "minItems": lambda value, least: not isinstance(value, list) or len(value) >= least,
    "maxItems": lambda value, most: not isinstance(value, list) or len(value) <= most,
}
_PARTS = {"type", "properties", "required", "additionalProperties", "items", "anyOf"}


def problem(arguments: object, schema: dict | None) -> str | None:
    """What is wrong with a call's arguments, or None.

    Of JSON Schema it knows ``type``, ``enum``, ``const``, ``anyOf``, ``properties``, ``required``, ``additionalProperties``,
    ``items``, ``pattern``, and the limits of numbers, lengths and items. Any other keyword is a
    problem itself, as nobody checked it. A reference to a result fits any type.
    """
    if schema is None:
        return "unknown tool"
    return _mismatch(arguments, {"type": "object", **schema}, "arguments")


def _is(value: object, kind: str) -> bool:
    return isinstance(value, _TYPES.get(kind, ())) and not (isinstance(value, bool) and kind in ("integer", "number"))


def _mismatch(value: object, schema: dict | bool, where: str) -> str | None:
    if isinstance(schema, bool):
        return None if schema else f"{where}: not allowed"
    unknown = sorted(set(schema) - _PARTS - _REMARKS - set(_LIMITS))
    if unknown:
        return f"{where}: can't check {unknown[0]}"
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return f"{where}: not of type {' or '.join(kinds)}"
    for name, holds in _LIMITS.items():
        if name in schema and not holds(value, schema[name]):
            return f"{where}: not an allowed value" if name in ("enum", "const") else f"{where}: breaks {name} {schema[name]}"
    if "anyOf" in schema and all(_mismatch(value, choice, where) for choice in schema["anyOf"]):
        return f"{where}: fits none of anyOf"
    found = []
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        found += [f"{where}: {name} is missing" for name in schema.get("required", []) if name not in value]
        if others is False:
            found += [f"{where}: {name} is not known" for name in sorted(set(value) - set(known))]
        found += [_mismatch(value[name], known.get(name, others), f"{where}.{name}") for name in sorted(value)]
    if isinstance(value, list) and "items" in schema:
        found += [_mismatch(v, schema["items"], f"{where}[{i}]") for i, v in enumerate(value)]
    return next((f for f in found if f), None)


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks, the same for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call id of a conversation, called or only answered.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``tool`` and ``arguments`` (JSON), ``results`` has
    ``conv_id``, ``call_id``, ``turn`` and ``content``; ``schemas`` maps tools to JSON schemas.
    Returns ``conv_id``, ``call_id``, ``turn``, ``step`` (0 for calls that need no result, else one
    more than the last one needed; null in a circle or if a needed call is absent),
    ``problem`` (null if there is none) and ``message``, the exchange as canonical JSON.
    Repeated ids keep their first turn. Rows without conversation or call id are dropped.
    """
    asked = calls.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct("turn", "tool", "arguments")).alias("call"))
    answered = results.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result"))
    steps = _steps(asked.select(*KEY, _needed(F.col("call.arguments")).alias("needs")))

    @F.pandas_udf("problem string, message string")
    def checked(tool: pd.Series, arguments: pd.Series, content: pd.Series, call_id: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_exchange(*row, schemas) for row in zip(tool, arguments, content, call_id, strict=True)], columns=["problem", "message"])

    both = asked.join(answered, KEY, "full").join(steps, KEY, "left")
    message = checked(F.col("call.tool"), F.col("call.arguments"), F.col("result.content"), F.col("call_id"))
    trouble = (
        F.when(F.col("call").isNull(), "result without a call")
        .when(F.col("result").isNull(), "call without a result")
        .when(F.col("step").isNull(), "needs a result that never comes")
    )
    return both.withColumn("checked", message).select(
        *KEY, F.coalesce("call.turn", "result.turn").alias("turn"), "step", F.coalesce(trouble, "checked.problem").alias("problem"), "checked.message")


def plain_messages(turns: DataFrame) -> DataFrame:
    """Turns that neither call a tool nor bring a result, in the columns of :func:`link_calls`.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``message`` is the role and content
    as canonical JSON; ``call_id``, ``step`` and ``problem`` are null.
    """

    @F.pandas_udf("string")
    def message(role: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series([canonical({"content": t, "role": r}) for r, t in zip(role, text, strict=True)], dtype=object)

    none = F.lit(None)
    return turns.select(
        "conv_id", none.cast("string").alias("call_id"), "turn", none.cast("int").alias("step"), none.cast("string").alias("problem"),
        message("role", "text").alias("message"))


def _exchange(tool: str | None, arguments: str | None, content: str | None, call_id: str, schemas: dict[str, dict]) -> tuple[str | None, str]:
    try:
        value = json.loads(arguments or "{}")
        wrong = problem(value, schemas.get(tool))
        message = canonical({"arguments": value, "id": call_id, "result": content, "tool": tool})
    except (ValueError, RecursionError) as err:  # what can't be read stays as it is
        wrong = "arguments: nested too deeply" if isinstance(err, RecursionError) else "arguments: not JSON"
        message = canonical({"arguments": arguments, "id": call_id, "result": content, "tool": tool})
    return wrong, message


def _needed(arguments: Column) -> Column:
    """The call ids whose results the arguments refer to."""
    found = F.regexp_extract_all(F.coalesce(arguments, F.lit("")), F.lit(r'\{\s*"\$result"\s*:\s*"([^"]+)"\s*\}'), F.lit(1))
    return F.array_distinct(found)


def _steps(calls: DataFrame) -> DataFrame:
    """The step of each call that can run, found one step at a time."""
    shared_dir(calls.sparkSession)  # makes sure a checkpoint folder is set
    waiting = calls.where("size(needs) > 0").select(*KEY, F.size("needs").alias("n_needs"), F.explode("needs").alias("need")).checkpoint()
    done = calls.where("size(needs) = 0").select(*KEY, F.lit(0).alias("step")).checkpoint()
    step, added = 0, not waiting.isEmpty()
    while added:
        step += 1
        known = done.select("conv_id", F.col("call_id").alias("need"))
        ready = waiting.join(known, ["conv_id", "need"]).groupBy(*KEY).agg(F.count("*").alias("n"), F.first("n_needs").alias("n_needs"))
        ready = ready.where("n = n_needs").join(done, KEY, "left_anti").select(*KEY, F.lit(step).alias("step")).checkpoint()
        added = not ready.isEmpty()
        done = done.union(ready)
    return done
