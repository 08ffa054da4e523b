"""Link the tool calls of conversations to their results and write them as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.llm.storage import stored
from hydrocast.session import fresh_folder

_KEY = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one more than the highest needed.

    A call needs another of its conversation if an argument is the string ``$`` plus that call's id.
    Calls in a circle, and those that need them, are not returned.

    Calls that need just one other form chains. Pointer jumping leads each of them to its chain's start,
    a call that needs none or several, in a number of rounds that grows with the logarithm of the chain's
    length. Calls that need several are then settled in rounds, once the starts of all their chains are.
    """
    needs = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), F.lit(1))))
    needs = calls.select(*_KEY, needs.alias("needed")).join(
        calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi")
    needs = stored(needs.withColumn("n", F.count("*").over(Window.partitionBy(_KEY))), "needs")

    chained = needs.where("n = 1").select(*_KEY, F.col("needed").alias("start"), F.lit(1).cast("long").alias("steps"))
    reach, longest = 1, chained.count()
    while reach <= longest:
        onward = chained.select("conv_id", F.col("call_id").alias("start"), F.col("start").alias("next"), F.col("steps").alias("more"))
        chained = stored(chained.join(onward, ["conv_id", "start"], "left").select(
            *_KEY, F.coalesce("next", "start").alias("start"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("moved")), "chains")
        reach *= 2
        if chained.where("moved").isEmpty():
            break

    # Chains that never end lead to one of their own calls, which is never settled.
    path = fresh_folder(calls.sparkSession, "starts")
    settled = stored(calls.select(*_KEY).join(needs, _KEY, "left_anti").withColumn("level", F.lit(0).cast("long")), "settled")
    settled.write.parquet(path)
    waiting = needs.where("n > 1").select(*_KEY, F.col("needed").alias("of")).join(
        chained.select("conv_id", F.col("call_id").alias("of"), "start", "steps"), ["conv_id", "of"], "left").select(
        *_KEY, F.coalesce("start", "of").alias("start"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps"),
        F.lit(None).cast("long").alias("level"))
    waiting = stored(waiting, "waiting")
    while not waiting.isEmpty() and not settled.isEmpty():
        new = settled.select("conv_id", F.col("call_id").alias("start"), F.col("level").alias("start_level"))
        waiting = stored(waiting.join(new, ["conv_id", "start"], "left").select(
            *_KEY, "start", "steps", F.coalesce("level", F.col("start_level") + F.col("steps")).alias("level")), "waiting")
        ready = waiting.groupBy(_KEY).agg(F.max("level").alias("level"), F.count_if(F.col("level").isNull()).alias("open"))
        settled = stored(ready.where("open = 0").drop("open"), "settled")
        settled.write.mode("append").parquet(path)
        waiting = waiting.join(settled, _KEY, "left_anti")
    starts = calls.sparkSession.read.schema(settled.schema).parquet(path)
    along = chained.join(starts.select("conv_id", F.col("call_id").alias("start"), "level"), ["conv_id", "start"])
    return starts.union(along.select(*_KEY, F.col("level") + F.col("steps"))).withColumn("level", F.col("level").cast("int"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, turn, call_id, level, problems, message), one row per call or result without a call.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text); ``results`` has conv_id, turn,
    call_id, content; ``schemas`` has name, parameter, type (a JSON type) and required. Ordering a
    conversation by (level, turn) puts every call after those whose results it uses.

    ``problems`` lists, in order: "no call", "no result", "circular", "unknown tool", "not an object",
    "missing P", "unexpected P" and "type of P". ``message`` is JSON without spaces and with sorted
    keys, also inside the arguments; arguments that are no JSON become null. Of several calls or
    results with one id, the first turn counts. Rows without conv_id or call_id are left out.
    """
    def earliest(rows: DataFrame, fields: list[str]) -> DataFrame:
        best = F.min(F.struct("turn", *fields)).alias("x")
        return rows.dropna(subset=_KEY).groupBy(_KEY).agg(best).select(*_KEY, "x.*")

    calls = stored(earliest(calls, ["name", "arguments"]), "calls")
    results = earliest(results, ["content"]).withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    tools = schemas.dropna(subset=["name", "parameter"]).dropDuplicates(["name", "parameter"]).groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", F.struct("type", "required")))).alias("expected"))
    linked = calls.join(results, _KEY, "left").join(call_levels(calls), _KEY, "left").join(tools, "name", "left")

    kind = F.schema_of_variant
    linked = linked.withColumn("parsed", F.try_parse_json("arguments"))
    linked = linked.withColumn("given", F.when(kind("parsed").startswith("OBJECT"), F.from_json("arguments", "map<string,variant>")))

    def json_type(value):
        name = kind(value)
        return (F.when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "BIGINT", "integer")
                .when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object")
                .when(name == "VOID", "null").otherwise("number"))

    def fits(value, wanted):
        refers = F.coalesce(F.try_variant_get(value, "$", "string").startswith("$"), F.lit(False))
        return (wanted == json_type(value)) | ((wanted == "number") & (json_type(value) == "integer")) | refers

    expected, given = F.col("expected"), F.col("given")
    names = F.array_sort(F.map_keys(expected))
    missing = F.filter(names, lambda p: expected[p]["required"] & ~F.map_contains_key(given, p))
    unexpected = F.filter(F.array_sort(F.map_keys(given)), lambda p: ~F.map_contains_key(expected, p))
    mistyped = F.filter(names, lambda p: F.map_contains_key(given, p) & ~fits(given[p], expected[p]["type"]))

    def when(condition, text):
        return F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))

    def each(prefix, found):
        return F.coalesce(F.transform(found, lambda p: F.concat(F.lit(prefix), p)), F.array().cast("array<string>"))

    problems = F.concat(
        when(F.col("answered").isNull(), "no result"), when(F.col("level").isNull(), "circular"),
        when(expected.isNull(), "unknown tool"), when(given.isNull(), "not an object"),
        each("missing ", missing), each("unexpected ", unexpected), each("type of ", mistyped))
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name",
                                 F.col("content").alias("result")), {"ignoreNullFields": "false"})
    orphans = results.join(calls, _KEY, "left_anti").select(
        *_KEY, F.lit(None).cast("int").alias("level"), F.array(F.lit("no call")).alias("problems"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result")),
                  {"ignoreNullFields": "false"}).alias("message"), F.col("result_turn").alias("turn"))
    rows = linked.select(*_KEY, "level", problems.alias("problems"), message.alias("message"), "turn")
    return rows.union(orphans).select("conv_id", "turn", "call_id", "level", "problems", "message")
