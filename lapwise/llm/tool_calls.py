"""Tool calls in chats, joined with their results, put in order, checked and written as canonical JSON.

An assistant message may hold ``{"tool_calls": [{"id", "name", "arguments"}]}`` and a tool message
``{"tool_call_id", "content"}``.  An argument can take the result of another call of its chat: ``{"$ref": "<id>"}``.
Values stay in Spark's variant type, whose JSON has sorted keys and no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.shared import stored

CALLS = "struct<tool_calls: array<struct<id: string, name: string, arguments: variant>>>"
RESULT = "struct<tool_call_id: string, content: variant>"
SCHEMA = "struct<type: variant, enum: array<variant>, required: array<string>, properties: map<string, variant>, additionalProperties: boolean, items: variant>"
#: the variant types that each JSON schema type allows; a type that is not named here allows everything
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DECIMAL.*|DOUBLE|FLOAT)", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}
#: values still to be checked, as JSON, with their place in the arguments and their schema
PARTS = "array<struct<path: string, value: string, schema: string>>"


def _json(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _part_errors(part: Column) -> Column:
    """What speaks against one value itself: its type, its enum, missing and unknown names."""
    schema, value = F.from_json(part["schema"], SCHEMA), part["value"]
    path = F.when(part["path"] == "", "").otherwise(F.concat(part["path"], F.lit(".")))
    names = F.map_keys(F.from_json(F.when(value.startswith("{"), value), "map<string, variant>"))
    types = F.coalesce(F.try_variant_get(schema["type"], "$", "array<string>"), F.array(F.try_variant_get(schema["type"], "$", "string")))
    known = F.map_from_arrays(F.array(*map(F.lit, TYPES)), F.array(*(F.lit(f"^{x}$") for x in TYPES.values())))
    fits = F.exists(types, lambda t: F.coalesce(F.regexp(F.schema_of_variant(F.try_parse_json(value)), F.try_element_at(known, t)), F.lit(True)))
    own = F.array(
        F.when(~fits, F.concat(part["path"], F.lit(": not "), F.array_join(types, " or "))),
        F.when(~F.exists(schema["enum"], lambda x: _json(x) == value), F.concat(part["path"], F.lit(": not in enum"))))
    missing = F.transform(F.array_except(schema["required"], names), lambda x: F.concat(path, x, F.lit(": missing")))
    closed = (schema["properties"].isNotNull() | (part["path"] == "")) & ~F.coalesce(schema["additionalProperties"], F.lit(False))
    properties = F.coalesce(F.map_keys(schema["properties"]), F.array().cast("array<string>"))
    unknown = F.transform(F.when(closed, F.array_except(names, properties)), lambda x: F.concat(path, x, F.lit(": unknown")))
    none = F.array().cast("array<string>")
    return F.when(value.startswith('{"$ref":'), none).otherwise(F.concat(F.array_compact(own), F.coalesce(missing, none), F.coalesce(unknown, none)))


def _inner_parts(part: Column) -> Column:
    """The fields or elements of one value that have a schema of their own."""
    schema, value = F.from_json(part["schema"], SCHEMA), part["value"]
    path = F.when(part["path"] == "", "").otherwise(F.concat(part["path"], F.lit(".")))
    fields = F.map_entries(F.map_filter(F.from_json(F.when(value.startswith("{"), value), "map<string, variant>"), lambda k, _: F.map_contains_key(schema["properties"], k)))
    elements = F.when(schema["items"].isNotNull(), F.from_json(F.when(value.startswith("["), value), "array<variant>"))
    none = F.array().cast(PARTS)
    return F.when(value.startswith('{"$ref":'), none).otherwise(F.concat(
        F.coalesce(F.transform(fields, lambda e: F.struct(F.concat(path, e["key"]).alias("path"), _json(e["value"]).alias("value"), F.to_json(F.try_element_at(schema["properties"], e["key"])).alias("schema"))), none),
        F.coalesce(F.transform(elements, lambda x, i: F.struct(F.concat(path, i.cast("string")).alias("path"), _json(x).alias("value"), F.to_json(schema["items"]).alias("schema"))), none)))


def _errors(arguments: Column, schema: Column) -> Column:
    """What speaks against the arguments (JSON), in order of place: missing or unknown names, wrong types, values outside an enum.

    Each step goes one level down, to the fields of objects and the elements of arrays; a schema has no more levels than braces.
    """
    start = F.struct(F.array(F.struct(F.lit("").alias("path"), arguments.alias("value"), schema.alias("schema"))).cast(PARTS).alias("parts"), F.array().cast("array<string>").alias("errors"))
    found = F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(F.regexp_replace(schema, r"[^{]", "")))), start, lambda seen, _: F.struct(
        F.flatten(F.transform(seen["parts"], _inner_parts)).alias("parts"),
        F.concat(seen["errors"], F.flatten(F.transform(seen["parts"], _part_errors))).alias("errors")))["errors"]
    return F.when(schema.isNull(), F.array(F.lit("unknown tool"))).when(
        ~F.coalesce(arguments, F.lit("")).startswith("{"), F.array(F.lit("arguments are no object"))).otherwise(F.array_sort(found))


def _levels(calls: DataFrame) -> DataFrame:
    """conv_id, id and level of the calls whose references lead to an end: 0 without any, else one above the highest.

    Each pass settles the calls whose references are all settled; there are as many passes as the longest chain.
    """
    needs = stored(calls.select("conv_id", "id", F.explode("refs").alias("ref")).distinct(), "references")
    done = stored(calls.where(F.size("refs") == 0).select("conv_id", "id", F.lit(0).alias("level")), "levels")
    last = done
    while not last.isEmpty() and not needs.isEmpty():
        settled = needs.join(done.select("conv_id", F.col("id").alias("ref"), "level"), ["conv_id", "ref"], "left")
        last = settled.groupBy("conv_id", "id").agg((F.max("level") + 1).alias("level"), F.count_if(F.col("level").isNull()).alias("open")).where("open = 0")
        last = stored(last.select("conv_id", "id", "level"), "levels")
        needs = stored(needs.join(last, ["conv_id", "id"], "left_anti"), "references")
        done = done.unionByName(last)
    return done


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call in ``messages`` (conv_id, turn, role, text, ...) with its result, order, check and JSON.

    ``tools`` (name, schema) has the JSON schema of each tool's arguments.  Returns conv_id, id, turn, position (in its
    message), name, level, errors, status and json.  Calls of a chat in the order of level, turn and position come after all
    calls that they refer to; level is null if references run in a circle or name no call, which is an error too.
    status is ``invalid`` with errors, else ``answered`` or ``open``.  json is canonical: arguments, id, name, result.

    Of several calls with one id in a chat the first counts, and the first result that follows it.  Rows with a null
    conv_id, turn or text, other roles and texts that are no such JSON hold no calls; results without a call are left out.
    Texts of any length are read whole; repeated rows count once; without messages the result is empty.
    """
    rows = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn", "role", F.col("text").cast("string").alias("text"))
    valid = rows.where(F.try_parse_json("text").isNotNull())
    calls = valid.where("role = 'assistant'").select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("position", "c")).where("c.id is not null")
    calls = calls.groupBy("conv_id", F.col("c.id").alias("id")).agg(F.min(F.struct("turn", "position", F.col("c.name").alias("name"), F.to_json("c.arguments").alias("arguments"))).alias("c"))
    # outside of strings alone can a brace stand next to a plain quotation mark
    refs = F.array_distinct(F.transform(F.regexp_extract_all("arguments", F.lit(r'\{"\$ref":("(?:[^"\\]|\\.)*+")\}'), 1), lambda x: F.from_json(F.concat(F.lit("["), x, F.lit("]")), "array<string>")[0]))
    calls = stored(calls.select("conv_id", "id", "c.*").withColumn("refs", F.coalesce(refs, F.array().cast("array<string>"))), "calls")
    results = valid.where("role = 'tool'").select("conv_id", F.col("turn").alias("at"), F.from_json("text", RESULT).alias("r")).select(
        "conv_id", "at", F.col("r.tool_call_id").alias("id"), F.to_json("r.content").alias("content"))
    answers = calls.select("conv_id", "id", "turn").join(results, ["conv_id", "id"]).where("at > turn").groupBy("conv_id", "id").agg(
        F.min(F.struct("at", "content")).alias("answer"))
    known = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    out = calls.join(_levels(calls), ["conv_id", "id"], "left").join(answers, ["conv_id", "id"], "left").join(known, "name", "left")
    arguments = F.try_parse_json("arguments")
    errors = F.concat(_errors(F.col("arguments"), F.col("schema")), F.when(F.col("level").isNull(), F.array(F.lit("references lead nowhere"))).otherwise(F.array().cast("array<string>")))
    out = out.withColumn("errors", errors)
    status = F.when(F.size("errors") > 0, "invalid").when(F.col("answer").isNotNull(), "answered").otherwise("open")
    record = F.to_json(F.struct(arguments.alias("arguments"), "id", "name", F.try_parse_json("answer.content").alias("result")))
    return out.select("conv_id", "id", "turn", "position", "name", "level", "errors", status.alias("status"), record.alias("json"))
