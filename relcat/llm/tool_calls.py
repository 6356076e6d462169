"""Chat logs with tool calls: link calls and results, order them, check arguments, write JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from relcat.llm.tables import cut

# How Spark names the type of a JSON value, by the type that a schema asks for.
TYPES = {
    "string": "^STRING",
    "integer": "^BIGINT",
    "number": "^(BIGINT|DOUBLE|DECIMAL|FLOAT)",
    "boolean": "^BOOLEAN",
    "array": "^ARRAY",
    "object": "^OBJECT",
    "null": "^VOID",
}
REFERENCE = "^\\$(.+)$"  # an argument of this form stands for the result of the call named after the $


def _arguments(calls: DataFrame) -> DataFrame:
    """One row per top-level argument: the call, key, type, and text if it is a string."""
    spark = calls.sparkSession
    parsed = calls.where("args is not null").select("conv_id", "call_id", "turn", "tool", "args")
    each = parsed.lateralJoin(spark.tvf.variant_explode(F.col("args").outer()))
    return each.select("conv_id", "call_id", "turn", "tool", "key", F.schema_of_variant("value").alias("type"),
                       F.try_variant_get("value", "$", "string").alias("text"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Calls and results, each once, with ``call_id`` as a struct of the id and the number of its use in the conversation.

    A result belongs to the last call before it, or to the first call if none is before it (``early``).
    """
    uses = Window.partitionBy("conv_id", "call_id").orderBy("turn", "is_result", "role", "tool", "text", "arguments")
    calls = F.count(F.when(~F.col("is_result"), 1)).over(uses.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    once = rows.where("call_id is not null").repartition("conv_id", "call_id").distinct()
    return (once.withColumn("nth", calls).withColumn("early", F.col("nth") == 0)
            .withColumn("call_id", F.struct(F.col("call_id").alias("id"), F.greatest("nth", F.lit(1)).alias("nth"))).drop("nth"))


def _needed(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """Add to ``needs`` (``conv_id``, ``call_id``, ``turn``, ``name``) the call that each name stands for, and its turn.

    That is the last call of this id up to the turn, or the first one if all come later; null if there is none.
    """
    call = F.struct("turn", "call_id")
    offered = calls.select("conv_id", F.col("call_id.id").alias("name"), "turn", F.col("call_id.nth").alias("nth"),
                           F.lit(1).alias("offer"), call.alias("call"))
    own = F.col("name") == F.col("call_id.id")  # a call can only use earlier results of its own id
    asked = needs.select("conv_id", "name", "turn", F.when(own, F.col("call_id.nth")).otherwise(2**62).alias("nth"), F.lit(0).alias("offer"), "call_id")
    names = Window.partitionBy("conv_id", "name")
    before = names.orderBy("turn", "nth", "offer").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.coalesce(F.last("call", ignorenulls=True).over(before), F.min("call").over(names))
    return (offered.unionByName(asked, allowMissingColumns=True).withColumn("found", found).where("offer = 0")
            .select("conv_id", "call_id", "name", F.col("found.call_id").alias("needed"), F.col("found.turn").alias("needed_turn")))


def levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one more than the highest that they need.

    Calls are peeled off level by level, each in a Spark job, so there are as many jobs as the
    longest chain of calls has links. Calls that need one another in a circle get no level.
    """
    key = ["conv_id", "call_id"]
    done = cut(calls.join(needs, key, "left_anti").select(*key, F.lit(0).alias("level")), "call-levels")
    waiting = cut(needs, "call-needs")
    level = 0
    while True:
        last = done.where(F.col("level") == level).select("conv_id", F.col("call_id").alias("needed"))
        left = cut(waiting.join(last, ["conv_id", "needed"], "left_anti"), "call-needs")
        ready = waiting.select(key).distinct().join(left, key, "left_anti")
        level += 1
        new = cut(ready.withColumn("level", F.lit(level)), "call-levels")
        if new.isEmpty():
            return done
        done, waiting = done.unionByName(new), left


def linked_messages(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Turn a log of messages, calls and results into ordered lines of canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool`` and
    ``arguments`` (JSON). A row with a ``call_id`` and role ``tool`` is a result; any other row
    with a ``call_id`` is a call. ``schemas`` has ``tool``, ``parameter``, ``type`` (string,
    integer, number, boolean, array, object or null) and ``required``.

    Returns one row per message and per call, the call with its result inside: ``conv_id``,
    ``turn``, ``level`` (of a call, above all calls whose results it uses), ``valid``,
    ``problems`` (sorted) and ``json`` (keys in order, no spare blanks). Sorting a conversation by
    ``turn``, ``level`` and ``call_id`` puts every call after those it needs, because a call moves behind the latest
    turn among them.

    - Arguments that aren't a JSON object, unknown tools and parameters, missing required
      parameters and wrong types are problems; so are calls without a result, results without a
      call (kept as rows of their own), calls that use an unknown result and calls in a circle.
    - A conversation may use an id again: a result belongs to the last call of its id before it,
      and an argument that names an id means its last call up to that turn. Further results of
      one call are rows of their own, with a problem. Rows that are equal count once. Null texts
      stay null.
    - Empty tables give an empty result. Other columns aren't read.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", "call_id", "tool", "arguments")
    key = ["conv_id", "call_id"]
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))

    numbered = cut(_numbered(rows.withColumn("is_result", is_result)), "numbered-calls")
    calls = numbered.where("not is_result").select(*key, "turn", "role", "text", "tool", "arguments")
    parsed = F.try_parse_json("arguments")
    calls = cut(calls.withColumn("args", F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)), "calls")
    answers = Window.partitionBy(*key).orderBy("early", "turn", "text", "tool", "arguments")
    results = (numbered.where("is_result").withColumn("place", F.row_number().over(answers))
               .select(*key, F.col("turn").alias("result_turn"), F.col("text").alias("result"), "place"))

    given = cut(_arguments(calls), "call-arguments")
    expected = schemas.select("tool", F.col("parameter").alias("key"), F.col("type").alias("wanted"), "required").dropDuplicates(["tool", "key"])
    reference = F.regexp_extract("text", REFERENCE, 1)
    needs = (given.where(F.col("type").startswith("STRING") & (reference != ""))
             .select(*key, "turn", reference.alias("name")).distinct())
    needs = cut(_needed(calls, needs), "needed-calls")
    known = needs.where("needed is not null")
    order = levels(calls.select(key), known.select(*key, "needed"))
    moved = known.groupBy(*key).agg(F.max("needed_turn").alias("needed_turn"))

    fits = F.lit(False)
    for name, pattern in TYPES.items():
        fits = fits | ((F.col("wanted") == name) & F.col("type").rlike(pattern))
    is_reference = F.col("type").startswith("STRING") & (F.regexp_extract("text", REFERENCE, 1) != "")
    wrong = (given.join(expected, ["tool", "key"], "left")
             .select(*key, F.when(F.col("wanted").isNull(), F.concat(F.lit("unknown parameter "), "key"))
                     .when(~fits & ~is_reference, F.concat(F.lit("wrong type of "), "key")).alias("problem")))
    missing = (calls.where("args is not null").select(*key, "tool").join(expected.where("required"), "tool")
               .join(given.select(*key, "key"), [*key, "key"], "left_anti")
               .select(*key, F.concat(F.lit("missing "), "key").alias("problem")))
    unresolved = needs.where("needed is null").select(*key, F.concat(F.lit("unknown result "), "name").alias("problem"))
    problems = (wrong.unionByName(missing).unionByName(unresolved).where("problem is not null")
                .groupBy(*key).agg(F.collect_set("problem").alias("found")))  # bounded by one call's arguments
    tools = expected.select("tool", F.lit(True).alias("known")).distinct()

    def flag(condition: Column, text: str) -> Column:
        return F.when(condition, F.lit(text))

    none = F.array().cast("array<string>")
    linked = (calls.join(order, key, "left").join(moved, key, "left").join(results.where("place = 1"), key, "left").join(problems, key, "left").join(tools, "tool", "left")
              .withColumn("problems", F.array_sort(F.array_compact(F.concat(F.coalesce("found", none), F.array(
                  flag(F.col("args").isNull(), "arguments are no JSON object"), flag(F.col("known").isNull(), "unknown tool"),
                  flag(F.col("result_turn").isNull(), "no result"), flag(F.col("level").isNull(), "calls in a circle")))))))
    canonical = F.to_json(F.struct(
        F.coalesce(F.to_json("args"), F.col("arguments")).alias("arguments"), F.col("call_id.id").alias("call_id"), F.col("text").alias("content"),
        F.col("result"), F.col("role"), F.col("tool")))
    linked = linked.select("conv_id", F.greatest("turn", "needed_turn").alias("turn"), "level", F.col("call_id.id").alias("call_id"), "problems", canonical.alias("json"))

    line = F.to_json(F.struct("call_id", F.col("text").alias("content"), "role"))
    left_over = (results.join(calls.select(*key, F.lit(True).alias("called")), key, "left").where("called is null or place > 1")
                 .select("conv_id", F.col("result_turn").alias("turn"), F.lit(0).alias("level"), F.col("call_id.id").alias("call_id"),
                         F.array(F.when(F.col("called").isNull(), "no call").otherwise("repeated result")).alias("problems"),
                         F.col("result").alias("text"), F.lit("tool").alias("role"))
                 .withColumn("json", line).drop("text", "role"))
    plain = (rows.where("call_id is null").distinct()
             .select("conv_id", "turn", F.lit(0).alias("level"), "call_id", none.alias("problems"), line.alias("json")))
    return (plain.unionByName(linked).unionByName(left_over)
            .select("conv_id", "turn", "level", "call_id", (F.size("problems") == 0).alias("valid"), "problems", "json"))
