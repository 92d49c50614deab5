"""Link the tool calls of conversations to their results, in an order that respects dependencies.

Calls and results are joined by identifier, calls get the level at which all they
depend on is done, arguments are checked against the tools' schemas, and each
call becomes one canonical JSON text: sorted keys, no spaces.  All of it is
joins and SQL functions, so a conversation of any length is spread like any
other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

KEY = ["conv_id", "call_id"]


def dependency_levels(calls: DataFrame) -> DataFrame:
    """Level of each call: 0 if it waits for none, else one more than the last call that it waits for.

    Calls in a cycle, or behind one, get no row.  Takes one round per level.
    """
    checkpoint_root(calls.sparkSession)
    calls = calls.select(*KEY, "depends_on").checkpoint()
    names = calls.select(*KEY).distinct()
    waits = calls.select(*KEY, F.explode("depends_on").alias("on")).distinct()
    waits = waits.join(names.withColumnRenamed("call_id", "on"), ["conv_id", "on"]).checkpoint()
    left, level, out = names, 0, None
    while True:
        ready = left.join(waits, KEY, "left_anti").withColumn("level", F.lit(level)).checkpoint()
        if ready.isEmpty():
            return ready if out is None else out
        out = ready if out is None else out.unionByName(ready)
        left = left.join(ready, KEY, "left_anti").checkpoint()
        waits = waits.join(ready.select("conv_id", F.col("call_id").alias("on")), ["conv_id", "on"], "left_anti").checkpoint()
        level += 1


#: SQL types of JSON values, by the type names of JSON Schema.
TYPES = {
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$", "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "string": "^STRING$", "boolean": "^BOOLEAN$",
    "null": "^VOID$", "object": "^OBJECT<", "array": "^ARRAY<",
}


def violations(value: Column, schema: dict, path: str = "") -> list[Column]:
    """The paths at which a JSON value breaks ``schema``, each as a column that is NULL if it doesn't.

    Understands ``type`` (one name or several), ``properties``, ``required`` and ``items`` of JSON Schema, at any depth.
    Other properties than those named are allowed.  Broken array elements are reported once, as ``path[]``.
    """
    names = schema.get("type", [])
    kinds = "|".join(TYPES[name] for name in ([names] if isinstance(names, str) else names))
    found = [F.when(~F.schema_of_variant(value).rlike(kinds), path)] if kinds else []
    for name, inner in schema.get("properties", {}).items():
        own, below = F.try_variant_get(value, f"$['{name}']", "variant"), f"{path}.{name}".lstrip(".")
        if name in schema.get("required", []):
            found.append(F.when(own.isNull(), below))
        found += [F.when(own.isNotNull(), bad) for bad in violations(own, inner, below)]
    if "items" in schema:
        elements = F.try_variant_get(value, "$", "array<variant>")
        found.append(F.when(F.exists(elements, lambda e: F.coalesce(*violations(e, schema["items"], "x"), F.lit("")) != ""), f"{path}[]"))
    return found


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per call, with its result, its place in the order, its errors and its JSON text.

    * ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text),
      ``depends_on`` (array of ``call_id`` of the same conversation, or NULL).
    * ``results``: ``conv_id``, ``call_id``, ``content`` (JSON text).
    * ``tools``: the JSON Schema of each tool's arguments, by name (see ``violations``).

    Returns ``conv_id``, ``turn``, ``call_id``, ``level``, ``errors`` and ``message``.
    Sorted by ``conv_id``, ``turn``, ``level``, ``call_id``, calls follow all those of
    their turn that they depend on.  ``errors`` holds any of ``no result``,
    ``no call`` (a result without one), ``cycle``, ``unknown tool``, ``bad arguments``
    (not a JSON object) and ``argument <path>`` (missing or of another type).

    Repeated rows count once; of several results the smallest text is taken.
    Rows with a NULL identifier are ignored, other columns too.
    """
    calls = calls.select(*KEY, "turn", "name", "arguments", F.coalesce("depends_on", F.array().cast("array<string>")).alias("depends_on"))
    calls = calls.dropna(subset=KEY).distinct()
    results = results.dropna(subset=KEY).groupBy(*KEY).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = calls.withColumn("called", F.lit(True)).join(results, KEY, "full").join(dependency_levels(calls), KEY, "left")
    linked = linked.withColumn("given", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("given").startswith("OBJECT<"), F.lit(False))
    wrong = [F.when(F.col("name") == name, F.array_compact(F.array(*violations(F.col("given"), schema), F.lit(None).cast("string")))) for name, schema in tools.items()]
    called = F.col("called").isNotNull()
    errors = F.array_compact(F.array(
        F.when(~called, "no call"),
        F.when(F.col("answered").isNull(), "no result"),
        F.when(called & F.col("level").isNull(), "cycle"),
        F.when(called & ~F.coalesce(F.col("name").isin(*tools), F.lit(False)), "unknown tool"),
        F.when(called & ~is_object, "bad arguments"),
    ))
    message = F.to_json(F.struct(
        F.col("given").alias("arguments"), F.col("call_id").alias("id"), "name", F.try_parse_json("content").alias("result"),
    ))
    none = F.array().cast("array<string>")
    arguments = F.when(is_object, F.transform(F.array_distinct(F.coalesce(*wrong, none)), lambda path: F.concat(F.lit("argument "), path)))
    return linked.select(
        "conv_id", "turn", "call_id", "level",
        F.concat(errors, F.coalesce(arguments, none)).alias("errors"),
        message.alias("message"),
    )
