"""Chat logs with tool calls as linked, checked and canonical messages.

Calls and their results are separate messages that share an identifier. They are
joined on it, put in an order in which every call follows the calls whose
results it uses, checked against the tools' parameters, and written as JSON with
sorted keys and no white space. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.staging import stage

CALLS = "content variant, tool_calls array<struct<id: string, name: string, arguments: variant>>"
RESULT = "tool_call_id string, content variant"
# How the type names of tool parameters appear in a variant's schema.
KINDS = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "object": "OBJECT.*", "array": "ARRAY.*", "null": "VOID"}


def canonical(json: Column) -> Column:
    """The JSON text with sorted keys and no white space; null if it is invalid."""
    return F.to_json(F.try_parse_json(json))


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments: unknown_tool, not_an_object, or missing, unexpected and mistyped names."""
    kinds = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    reference = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, v: F.to_json(v).startswith('{"$result":'))
    pattern = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    names = F.transform(parameters, lambda p: p["name"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(kinds, p["name"])),
                          lambda p: F.concat(F.lit("missing "), p["name"]))
    unexpected = F.transform(F.filter(F.map_keys(kinds), lambda k: ~F.array_contains(names, k)), lambda k: F.concat(F.lit("unexpected "), k))
    mistyped = F.transform(F.filter(parameters, lambda p: F.map_contains_key(kinds, p["name"]) & ~F.element_at(reference, p["name"])
                                    & ~F.rlike(F.element_at(kinds, p["name"]), F.concat(F.lit("^("), F.element_at(pattern, p["type"]), F.lit(")$")))),
                           lambda p: F.concat(F.lit("mistyped "), p["name"]))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown_tool"))).when(kinds.isNull(), F.array(F.lit("not_an_object")))
            .otherwise(F.array_sort(F.concat(missing, unexpected, mistyped))))


def call_levels(uses: DataFrame) -> DataFrame:
    """Topological level of every call in ``uses`` (conv_id, call_id, used_id: null if it uses none).

    A call is one level above the highest call that it uses. Calls on a cycle,
    and those above one, get no row. Takes one round per level.
    """
    key = ["conv_id", "call_id"]
    calls = uses.groupBy(key).agg(F.count("used_id").alias("uses"))
    placed = calls.where("uses = 0").select(*key, F.lit(0).alias("level"))
    open_ = stage(uses.where("used_id is not null"), "tool-chat")
    new = placed = stage(placed, "tool-chat")
    level = 0
    while not open_.isEmpty() and not new.isEmpty():
        level += 1
        done = new.select("conv_id", F.col("call_id").alias("used_id"))
        left = stage(open_.join(done, ["conv_id", "used_id"], "left_anti"), "tool-chat")
        new = stage(open_.select(key).distinct().join(left.select(key), key, "left_anti").withColumn("level", F.lit(level)), "tool-chat")
        placed, open_ = placed.union(new), left
    return placed


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link the tool calls of ``messages`` (conv_id, turn, role, text) with their results.

    An assistant's text may be ``{"tool_calls": [{"id", "name", "arguments"}]}``,
    a tool's is ``{"tool_call_id", "content"}``; an argument ``{"$result": id}``
    uses another call's result. ``tools`` has the parameters: tool, name, type
    (a JSON type name) and required. Returns a row per call, per result without
    a call, per further result of a call and per other message: conv_id, turn, place (in the turn), level,
    call_id, tool, status, problems and message. By (level, turn, place) every call
    of a conversation follows those it uses. Status is plain for other messages
    (level null), and otherwise the first that holds of orphan_result, further_result,
    unlinkable, cyclic, invalid, no_result and ok. Calls without an id or a
    conversation are unlinkable; such results are orphans that keep their text as it
    is. Of several results for one id the earliest is the call's, and each other one
    a further result of its own; calls that repeat an id share its level and result.
    ``content`` beside tool calls is a plain message. Null texts are plain messages
    with null content.
    """
    key = ["conv_id", "call_id"]
    messages = messages.select("conv_id", "turn", "role", "text")
    calls = messages.where("role = 'assistant'").select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call"))
    calls = calls.select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("tool"),
                         F.to_json("call.arguments").alias("arguments"))
    results = messages.where("role = 'tool'").withColumn("result", F.from_json("text", RESULT))
    results = stage(results.where("conv_id is not null and result.tool_call_id is not null").select(
        "conv_id", "turn", F.col("result.tool_call_id").alias("call_id"), F.to_json("result.content").alias("content"),
        F.monotonically_increasing_id().alias("number")), "tool-chat")
    first = stage(results.groupBy(key).agg(F.min(F.struct("turn", "content", "number")).alias("result")), "tool-chat")
    further = results.join(first.select("result.number"), "number", "left_anti")
    used = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'\{"\$result":"([^"]+)"\}'), 1))
    uses = calls.where("call_id is not null").select(*key, F.explode_outer(used).alias("used_id")).distinct()
    known = uses.select("conv_id", F.col("call_id").alias("used_id"), F.lit(True).alias("known")).distinct()
    # What refers to no call of the conversation puts nothing in order.
    uses = uses.join(known, ["conv_id", "used_id"], "left").select(*key, F.when(F.col("known"), F.col("used_id")).alias("used_id"))
    parameters = tools.groupBy("tool").agg(F.sort_array(F.collect_set(F.struct("name", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters"))
    linked = (calls.withColumn("is_call", F.lit(True)).join(first.hint("shuffle_hash"), key, "full")
              .join(call_levels(uses), key, "left").join(parameters, "tool", "left"))
    is_call = F.col("is_call").isNotNull()
    problems = F.when(is_call, _problems(F.col("arguments"), F.col("parameters"))).otherwise(F.array().cast("array<string>"))
    status = (F.when(~is_call, "orphan_result").when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "unlinkable").when(F.col("level").isNull(), "cyclic").when(F.size(problems) > 0, "invalid")
              .when(F.col("result").isNull(), "no_result").otherwise("ok"))
    call = F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
                    F.try_parse_json("result.content").alias("result"))
    linked = linked.select("conv_id", F.coalesce("turn", "result.turn").alias("turn"), F.coalesce("place", F.lit(0)).alias("place"), "level",
                           "call_id", "tool", status.alias("status"), problems.alias("problems"),
                           F.to_json(F.struct(F.lit("tool").alias("role"), call.alias("tool_call"))).alias("message"))
    is_plain = F.coalesce(F.col("role"), F.lit("")) != "tool"
    has_calls = (F.col("role") == "assistant") & (F.size(F.from_json("text", CALLS)["tool_calls"]) > 0)
    no_key = F.col("conv_id").isNull() | F.from_json("text", RESULT)["tool_call_id"].isNull()
    plain = messages.where(F.when(is_plain, ~F.coalesce(has_calls, F.lit(False))).otherwise(no_key)).select(
        "conv_id", "turn", F.lit(0).alias("place"), F.lit(None).cast("int").alias("level"), F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("string").alias("tool"), F.when(is_plain, "plain").otherwise("orphan_result").alias("status"), F.array().cast("array<string>").alias("problems"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("message"))
    beside = messages.where(has_calls).select("conv_id", "turn", F.from_json("text", CALLS)["content"].alias("content"), "role").where(
        "content is not null and not is_variant_null(content)")

    def unlinked(rows: DataFrame, status: str, call_id: Column, message: Column) -> DataFrame:
        return rows.select("conv_id", "turn", F.lit(0).alias("place"), F.lit(None).cast("int").alias("level"), call_id.alias("call_id"),
                           F.lit(None).cast("string").alias("tool"), F.lit(status).alias("status"),
                           F.array().cast("array<string>").alias("problems"), F.to_json(message).alias("message"))

    no_id = F.lit(None).cast("string")
    result = F.struct(F.col("call_id").alias("id"), F.try_parse_json("content").alias("result"))
    return (linked.union(plain).union(unlinked(beside, "plain", no_id, F.struct("content", "role")))
            .union(unlinked(further, "further_result", F.col("call_id"), F.struct(F.lit("tool").alias("role"), result.alias("tool_call")))))
