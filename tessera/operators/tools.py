"""Agent tools: a registry of Python functions run over a table of tool calls.

A tool is a plain Python function of its JSON arguments, as an agent framework
would register it. Tool calls are rows ``(name, input_json)``; they run in
Arrow batches through one vectorized UDF, so Python is entered once per batch,
not once per row. Each call yields ``(value, result, error)``: a numeric
value, its text as the model sees it, or an error message.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOOL_RESULT = T.StructType([
    T.StructField("value", T.DoubleType()), T.StructField("result", T.StringType()),
    T.StructField("error", T.StringType()),
])


class ToolError(Exception):
    """A tool call that cannot run: unknown tool or bad arguments."""


def _reject_constant(name: str):
    raise ValueError(f"not a JSON number: {name}")


def _number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _two_numbers(input_json: str | None) -> tuple:
    if input_json is None:
        raise ToolError("invalid arguments: missing input")
    try:
        args = json.loads(input_json, parse_constant=_reject_constant)
    except (ValueError, TypeError, RecursionError) as e:
        raise ToolError("invalid arguments: invalid JSON") from e
    if not isinstance(args, dict) or set(args) != {"a", "b"}:
        raise ToolError("invalid arguments: expected exactly the fields a and b")
    a, b = args["a"], args["b"]
    if not (_number(a) and _number(b)):
        raise ToolError("invalid arguments: a and b must be numbers")
    return a, b


def add(input_json: str | None):
    a, b = _two_numbers(input_json)
    return a + b


def multiply(input_json: str | None):
    a, b = _two_numbers(input_json)
    return a * b


# The calculator agent's tools, by the exact name the model must request.
CALCULATOR_TOOLS: dict[str, Callable] = {"add": add, "multiply": multiply}


def as_text(value) -> str:
    """Python's text for a result: '20' for integers, shortest repr for floats."""
    if isinstance(value, int):
        return str(value)
    return repr(float(value))


def run_one(tools: dict[str, Callable], name, input_json) -> tuple:
    """(value, result, error) of one call; never raises."""
    fn = tools.get(name) if isinstance(name, str) else None
    if fn is None:
        return None, None, f"unknown tool: {name}"
    try:
        out = fn(input_json)
        text = as_text(out)
    except ToolError as e:
        return None, None, str(e)
    except Exception as e:  # a tool may raise anything, and some results have no text
        return None, None, f"tool failed: {e}"
    try:
        value = float(out)
    except OverflowError:
        value = float("inf") if out > 0 else float("-inf")
    return value, text, None


def tool_runner(tools: dict[str, Callable] | None = None) -> Callable[[Column, Column], Column]:
    """A column function ``(name, input_json) -> struct<value, result, error>``."""
    registry = dict(tools or CALCULATOR_TOOLS)

    @F.pandas_udf(TOOL_RESULT)
    def run(names: pd.Series, inputs: pd.Series) -> pd.DataFrame:
        rows = [run_one(registry, n if isinstance(n, str) else None,
                        i if isinstance(i, str) else None)
                for n, i in zip(names, inputs)]
        return pd.DataFrame(rows, columns=["value", "result", "error"])

    return run
