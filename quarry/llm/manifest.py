"""A Merkle manifest of a dataset: prove that single rows are unchanged, or find those that aren't.

Every row becomes a leaf, the hash of its columns.  Within each part of the dataset,
runs of consecutive hashes are hashed again, level by level, until one is left;
the parts' hashes are joined likewise to the hash of the whole.  Built levels are
stored as rows that name their parent.  A recursive query then climbs from
the leaves to the top, collects the neighbours' hashes on the way (the proof)
and folds the hashes of the rows as they are now into the ones above.

Leaves of one run share their way up, so they climb together, as one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.order import numbered
from quarry.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The tree over the hashes of all parts; those of parts are named ``-`` (NULL) or ``=name``.
WHOLE = "*"
#: Setting that stops recursive queries beyond a number of rows.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 over all columns: ``-`` for NULL, otherwise the number of bytes, a colon, and the value as text."""
    texts = [column.cast("string") for column in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def with_parent(nodes: DataFrame, trees: int, fan_out: int) -> DataFrame:
    """Add the name of the run that each node belongs to, and its ``place`` there; NULL at the very top.

    A node is the one ``at`` a position among the ``n`` of a ``level`` of its ``tree``.  The last one of a
    part stands in the tree of the whole, at the ``rank`` of the part.
    """
    name = lambda tree, level, at: F.concat(level.cast("string"), F.lit("/"), F.floor(at / fan_out).cast("string"), F.lit("/"), tree)
    top = F.when(F.lit(trees > 1), name(F.lit(WHOLE), F.lit(0), F.col("rank")))
    inside = F.col("n") > 1
    return nodes.withColumns({
        "parent": F.when(inside, name(F.col("tree"), F.col("level"), F.col("at"))).otherwise(top),
        "place": F.when(inside, F.col("at") % fan_out).otherwise(F.col("rank") % fan_out),
    })


def build_levels(nodes: DataFrame, most: int, trees: int, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash the runs of every tree, level by level; return the stored levels, and the last node of each tree.

    ``most`` is the size of the largest tree.  ``changed`` is the hash of a leaf as it is now, NULL above leaves.
    """
    spark, levels, tops = nodes.sparkSession, [], nodes.where("n = 1")
    while most > 1:
        path = work_dir(spark, "level")
        below = F.array_sort(F.collect_list(F.struct("place", "hash", "changed")))
        runs = with_parent(nodes.where("n > 1"), trees, fan_out).groupBy(F.col("parent").alias("run")).agg(
            below.alias("below"), *(F.first(c).alias(c) for c in ("tree", "level", "at", "n", "rank"))
        )
        runs.select(
            "run", "tree", F.col("level") + 1, F.floor(F.col("at") / fan_out), F.ceil(F.col("n") / fan_out), "rank", "below.hash", "below.changed"
        ).toDF("run", "tree", "level", "at", "n", "rank", "hash", "changed").write.parquet(path)
        levels.append(spark.read.parquet(path))
        nodes = levels[-1].withColumns({"hash": F.sha2(F.array_join("hash", ""), 256), "changed": F.lit(None).cast("string")}).drop("run")
        tops, most = tops.unionByName(nodes.where("n = 1")), -(-most // fan_out)
    return levels, tops


def replaced(hashes: str, at: str, new: str) -> str:
    """SQL for the hash of a run in which the hash at ``at`` is ``new``; NULL stays NULL."""
    return f"IF({new} IS NULL, NULL, sha2(array_join(transform({hashes}, (h, i) -> IF(i = {at}, {new}, h)), ''), 256))"


@contextmanager
def unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Let recursive queries return as many rows as there are; they end by themselves at the top."""
    before = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(ROW_LIMIT)
        else:
            spark.conf.set(ROW_LIMIT, before)


def climb(runs: DataFrame) -> DataFrame:
    """Per run that holds leaves: ``around``, the neighbours' hashes above it, and what its leaves fold into at the top."""
    spark, path = runs.sparkSession, work_dir(runs.sparkSession, "climbed")
    climbed = spark.sql(
        f"""
        WITH RECURSIVE climbed (run, above, place, around, folded, own, subroot) AS (
            SELECT run, parent, place, '', transform(changed, (c, at) -> {replaced("hash", "at", "c")}),
                   sha2(array_join(hash, ''), 256), CAST(NULL AS string)
            FROM {{runs}} WHERE exists(changed, c -> c IS NOT NULL)
            UNION ALL
            SELECT c.run, r.parent, r.place, concat(c.around, array_join(filter(r.hash, (h, i) -> i <> c.place), '')),
                   transform(c.folded, f -> {replaced("r.hash", "c.place", "f")}),
                   sha2(array_join(r.hash, ''), 256), IF(r.tree = '{WHOLE}', coalesce(c.subroot, c.own), NULL)
            FROM climbed c JOIN {{runs}} r ON c.above = r.run
        )
        SELECT run, around, folded, own AS root, subroot FROM climbed WHERE above IS NULL
        """,
        runs=runs,
    )
    with unlimited_recursion(spark):
        climbed.write.parquet(path)
    return spark.read.parquet(path)


def manifest(
    rows: DataFrame, columns: list[str], changes: dict[str, Column] | None = None, part: str = "lang", key: str = "doc_id", fan_out: int = 8
) -> DataFrame:
    """Hash a dataset and prove each of its rows.

    A leaf hashes the ``columns`` of a row.  Leaves of a ``part`` are ordered by ``key``;
    parts by name, as UTF-8 bytes, NULL first.  ``changes`` says what some
    columns hold now, to check that against the manifest.  Returns one row per row:

    * ``key``, and ``leaf``, the hash of the row.
    * ``subroot`` and ``root``: the hashes of its part and of all rows.
    * ``proof``: the hashes beside its way up, in order, as one text.
    * ``folded_root``: what the root would be with the row as it is now.
    * ``verified``: whether that equals ``root``.

    Any column may be NULL or empty.  Repeated rows are leaves of their own; rows with
    equal keys are ordered by their hashes, and those without a key come first.  A single
    row is its own root with an empty proof; an empty table gives no rows.  Other
    columns are ignored.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "leaves")
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("-"))
    now = leaf_hash([(changes or {}).get(name, F.col(name)) for name in columns])
    rows.select(
        F.col(key).alias("key"), tree.alias("tree"), leaf_hash([F.col(name) for name in columns]).alias("hash"), now.alias("changed")
    ).write.parquet(path)
    leaves = numbered(spark.read.parquet(path), "tree", [F.col("key"), F.col("hash"), F.col("changed")], "at")
    sizes = leaves.groupBy(F.lit(WHOLE).alias("whole"), "tree").agg(F.count("*").alias("n"))
    parts = numbered(sizes, "whole", [F.col("tree")], "rank").drop("whole")
    trees, most = parts.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    leaves = leaves.join(parts, "tree").withColumn("level", F.lit(0))

    levels, tops = build_levels(leaves.drop("key"), most, trees, fan_out)
    whole = tops.withColumns({"tree": F.lit(WHOLE), "level": F.lit(0), "at": F.col("rank"), "n": F.lit(trees), "rank": F.lit(None).cast("long")})
    levels += build_levels(whole, trees, trees, fan_out)[0]
    placed = with_parent(leaves, trees, fan_out).select("key", "hash", "changed", (F.col("n") == 1).alias("alone"), F.col("parent").alias("run"), "place")
    if levels:
        runs = levels[0]
        for level in levels[1:]:
            runs = runs.unionByName(level)
        placed = placed.join(climb(with_parent(runs, trees, fan_out)).join(runs.select("run", F.col("hash").alias("beside")), "run"), "run")
        beside = F.array_join(F.filter("beside", lambda h, i: i != F.col("place")), "")
        folded = F.get("folded", F.col("place").cast("int"))
        subroot = F.when(F.col("alone"), F.col("hash")).otherwise(F.coalesce("subroot", "root"))
    else:  # a single row
        placed = placed.withColumns({"root": F.col("hash"), "around": F.lit("")})
        beside, folded, subroot = F.lit(""), F.col("changed"), F.col("hash")
    return placed.select(
        F.col("key").alias(key), F.col("hash").alias("leaf"), subroot.alias("subroot"), "root", F.concat(beside, "around").alias("proof"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )
