"""Link tool calls to their results, order and validate them, and write them as canonical JSON.

Calls and results meet in a join on conversation and call id. A call may name another whose
result it uses; its ``step`` is the number of calls that must come before it, found by
doubling: every round follows twice as many links. Ordering a conversation's calls by
``step`` is therefore a topological order, and no conversation has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.session import shared_dir

KEY = ["conv_id", "call_id"]
KINDS = {"string": "^STRING", "integer": r"^(TINYINT|SMALLINT|INT|BIGINT)|^DECIMAL\(\d+,0\)", "number": "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)",
         "boolean": "^BOOLEAN", "array": "^ARRAY", "object": "^OBJECT"}


def parsed(text: Column) -> Column:
    """A JSON text as a variant; null unless it is exactly one object."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    only = F.try_variant_get(listed, "$[1]", "variant").isNull() & F.schema_of_variant(F.try_variant_get(listed, "$[0]", "variant")).startswith("OBJECT")
    return F.when(only, F.try_variant_get(listed, "$[0]", "variant"))


def problems(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments, by the schema of its tool (``properties`` with ``type``, and ``required``)."""
    found = [F.when(arguments.isNull(), "arguments are not one object"), F.when(name.isNull() | ~name.isin(list(schemas)), "unknown tool")]
    for tool, schema in schemas.items():
        for key, rule in schema.get("properties", {}).items():
            value = F.try_variant_get(arguments, f"$['{key}']", "variant")
            wrong = value.isNotNull() & ~F.schema_of_variant(value).rlike(KINDS[rule["type"]])
            found.append(F.when((name == tool) & wrong, f"{key} is not of type {rule['type']}"))
            if key in schema.get("required", []):
                found.append(F.when((name == tool) & arguments.isNotNull() & value.isNull(), f"{key} is missing"))
    return F.array_compact(F.array(*found))


def steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of each distinct call; null for calls that wait for themselves."""
    known = calls.groupBy(KEY).agg(F.min("after").alias("after"))
    here = known.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("there"))
    state = known.join(here, ["conv_id", "after"], "left").select(*KEY, F.when(F.col("there"), F.col("after")).alias("up"))
    state = state.withColumn("step", F.col("up").isNotNull().cast("long")).checkpoint()
    for _ in range(max(1, state.count().bit_length())):
        if state.filter("up is not null").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        state = state.join(above, ["conv_id", "up"], "left").select(
            *KEY, F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")
        ).checkpoint()
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call: conv_id, call_id, step, problems and canonical ``json``.

    ``calls`` has conv_id, call_id, ``after`` (the id of the call it builds on, or null), name
    and arguments (JSON text); ``results`` has conv_id, call_id and output. Of several
    results the smallest text counts. Calls without a result, with an id that is null, or that
    wait for themselves say so in ``problems``; all are kept. The JSON has sorted keys and no
    white space; arguments that are no object are null there. An ``after`` that names no call
    is ignored.
    """
    shared_dir(calls.sparkSession)
    output = results.groupBy(KEY).agg(F.min("output").alias("output"), F.lit(True).alias("answered"))
    joined = calls.join(output, KEY, "left").join(steps(calls.filter("call_id is not null")), KEY, "left")
    arguments = F.col("arguments_read")
    faults = F.concat(
        problems(F.col("name"), arguments, schemas),
        F.array_compact(F.array(F.when(F.col("answered").isNull(), "no result"), F.when(F.col("step").isNull(), "no place in the order"))),
    )
    body = F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("name"), F.col("output").alias("result"))
    return joined.withColumn("arguments_read", parsed(F.col("arguments"))).select(
        *KEY, "step", faults.alias("problems"), F.to_json(body, {"ignoreNullFields": "false"}).alias("json")
    )
