"""Formats the tool calls of conversations for training, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.storage import stored


def format_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Link calls to their results, order them, check their arguments and write each as JSON.

    - ``calls``: ``conv_id``, ``call_id``, ``after`` (the call whose result it uses, or null),
      ``tool`` and ``arguments`` (JSON).
    - ``results``: ``conv_id``, ``call_id`` and ``content``.
    - ``parameters``: ``tool``, ``name``, ``type`` (string, integer, number, boolean, array or
      object) and ``required``.

    Ids name calls within their conversation, so others may use the same ones.

    Returns a row for each pair of a call and a result, and for each call without one: ``conv_id``,
    ``call_id``, ``level``, ``problems`` (sorted) and ``message``. A call that uses
    several results has a row for each, alike but for ``after``. Its level is one more than the
    highest of those calls, so sorting by ``level`` and ``call_id`` puts calls after what they
    use. It is null in a circle of calls. A call that follows an unknown one has the problem
    ``unknown call`` and starts at 0. Further problems are ``no result``, ``unknown tool``, ``not an
    object`` (broken JSON and repeated keys too), ``missing NAME``, ``unexpected NAME`` and ``wrong
    type NAME``; an argument that is null counts as missing. The message has its keys in order and
    no spaces, at every depth. Repeated rows of calls or parameters count once; calls without an id
    have no result. Other columns are left out.
    """
    levels = call_levels(calls)
    calls = calls.select("conv_id", "call_id", "tool", "arguments").distinct()
    schemas = parameters.where("name is not null").groupBy(F.col("tool").alias("known_tool")).agg(
        F.map_from_entries(F.collect_set(F.struct("name", F.lower("type")))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("name"))).alias("needed"),
    )
    results = results.select(F.col("conv_id").alias("answered_in"), F.col("call_id").alias("answered"), F.col("content"))
    linked = (
        calls.join(levels, (calls["call_id"] == levels["node"]) & calls["conv_id"].eqNullSafe(levels["conv"]), "left")
        .join(
            results,
            (calls["call_id"] == results["answered"]) & calls["conv_id"].eqNullSafe(results["answered_in"]),
            "left",
        )
        .join(schemas, F.col("tool") == F.col("known_tool"), "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.try_variant_get("parsed", "$", "map<string, variant>"))
    )
    message = F.to_json(
        F.struct(
            F.coalesce(F.to_json("parsed"), F.to_json(F.struct("arguments"))).alias("arguments"),
            F.col("call_id").cast("string").alias("id"),
            F.col("tool").alias("name"),
            F.col("content").alias("result"),
        ),
        {"ignoreNullFields": "false"},
    )
    return linked.select(
        "conv_id",
        "call_id",
        F.when(F.col("node").isNull(), F.lit(0)).otherwise(F.col("level")).alias("level"),
        _problems().alias("problems"),
        message.alias("message"),
    )


def _problems() -> Column:
    """What is wrong with a linked call."""
    given = F.map_filter(F.coalesce("given", F.create_map().cast("map<string, variant>")), lambda _, v: ~F.is_variant_null(v))
    names = F.map_keys(given)
    known = F.map_keys("types")
    wrong = F.filter(
        F.array_intersect(names, known),
        lambda name: ~_fits(F.element_at(given, name), F.element_at("types", name)),
    )
    arguments = F.when(F.col("known_tool").isNull(), F.array(F.lit("unknown tool"))).otherwise(
        F.concat(
            _prefixed("missing ", F.array_except("needed", names)),
            _prefixed("unexpected ", F.array_except(names, known)),
            _prefixed("wrong type ", wrong),
        )
    )
    return F.array_sort(
        F.concat(
            F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array()),
            F.when(F.col("unknown"), F.array(F.lit("unknown call"))).otherwise(F.array()),
            F.when(F.col("given").isNull(), F.array(F.lit("not an object"))).otherwise(arguments),
        )
    )


def _prefixed(prefix: str, names: Column) -> Column:
    return F.transform(names, lambda name: F.concat(F.lit(prefix), name))


def _fits(value: Column, wanted: Column) -> Column:
    """Whether a value is of a JSON schema's type. Numbers such as 2.0 are integers too."""
    found = F.schema_of_variant(value)
    number = (found == "BIGINT") | (found == "DOUBLE") | found.startswith("DECIMAL")
    whole = number & (F.try_variant_get(value, "$", "double") % 1 == 0)
    return (
        F.when(wanted == "string", found == "STRING")
        .when(wanted == "integer", whole)
        .when(wanted == "number", number)
        .when(wanted == "boolean", found == "BOOLEAN")
        .when(wanted == "array", found.startswith("ARRAY"))
        .when(wanted == "object", found.startswith("OBJECT"))
        .otherwise(F.lit(False))
    )


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv``, ``node``, ``level`` and ``unknown`` (follows a call that isn't there) of each call id
    of a conversation.

    The level is the length of the longest way back. Where a way of some length begins, shorter ones do
    too, so the length is found bit by bit from the ways of 1, 2, 4 ... steps. A chain of a million
    calls takes twenty rounds up and twenty down.
    """
    named = calls.where("call_id is not null").select(F.col("conv_id").alias("conv"), F.col("call_id").alias("node"), F.col("after").alias("up"))
    there = named.select(F.col("conv").alias("up_conv"), F.col("node").alias("up_node")).distinct()
    linked = stored(
        named.distinct().join(there, (F.col("up") == F.col("up_node")) & F.col("conv").eqNullSafe(F.col("up_conv")), "left")
        .select("conv", "node", F.col("up_node").alias("up"), (F.col("up").isNotNull() & F.col("up_node").isNull()).alias("unknown")),
        "tool-calls",
    )
    nodes = linked.groupBy("conv", "node").agg(F.max("unknown").alias("unknown"))
    ways = [linked.where("up is not null").select("conv", "node", "up")]
    longest = max((row[0] for row in nodes.groupBy("conv").count().agg(F.max("count")).collect() if row[0]), default=0)
    while 2 ** (len(ways) - 1) < longest and not ways[-1].isEmpty():
        ways.append(stored(_onward(ways[-1], ways[-1]), "tool-calls"))
    # A way of as many steps as a conversation has calls passes one of them twice.
    circles = ways.pop().select("conv", "node").distinct().withColumn("circle", F.lit(True))
    state = nodes.select("conv", "node", F.col("node").alias("up"), F.lit(0).cast("long").alias("level"))
    for power in range(len(ways) - 1, -1, -1):
        further = _onward(state, ways[power]).withColumn("level", F.col("level") + 2**power)
        # Those that get no further stay where they are.
        most = Window.partitionBy("conv", "node")
        both = state.unionByName(further).withColumn("most", F.max("level").over(most))
        state = stored(both.where("level = most").drop("most"), "tool-calls")
    levels = state.groupBy("conv", "node").agg(F.max("level").alias("level"))
    found = _beside(_beside(nodes, levels), circles)
    return found.select("conv", "node", F.when(F.col("circle").isNull(), F.col("level")).alias("level"), "unknown")


def _onward(ways: DataFrame, steps: DataFrame) -> DataFrame:
    """Ways continued by further steps from where they end, each different one once."""
    steps = steps.select(F.col("conv").alias("step_conv"), F.col("node").alias("from"), F.col("up").alias("to"))
    met = (F.col("up") == F.col("from")) & F.col("conv").eqNullSafe(F.col("step_conv"))
    kept = [name for name in ways.columns if name != "up"]
    return ways.join(steps, met).select(*kept, F.col("to").alias("up")).distinct()


def _beside(nodes: DataFrame, facts: DataFrame) -> DataFrame:
    """Nodes with what is known of them."""
    facts = facts.withColumnsRenamed({"conv": "fact_conv", "node": "fact_node"})
    same = (F.col("node") == F.col("fact_node")) & F.col("conv").eqNullSafe(F.col("fact_conv"))
    return nodes.join(facts, same, "left").drop("fact_conv", "fact_node")
