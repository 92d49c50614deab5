"""Find secrets in every version of every file, scanning no content twice.

Texts are addressed by their content.  A ledger, a stored table, says which
version of which rule has read which content, and what it found.  A run scans only
the pairs of content and rule version that the ledger lacks, adds them to it, and
joins the findings back to all places where the content stands.

Everything is joins and SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER = "content binary, rules array<string>, found array<struct<start:int,end:int,rule:string>>"


class Rule(NamedTuple):
    """A kind of secret: ``value``, of at least ``least`` characters, right after ``before``.

    Both are regular expressions.  Matches are found from left to right and don't overlap; those
    with too short a value are dropped afterwards.  ``hint`` is text that every match holds.
    Raise ``version`` with every change, so that known contents are scanned again.
    """

    kind: str
    version: int
    value: str
    least: int = 1
    before: str = ""
    hint: str = ""

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned passwords and tokens, long hexadecimal numbers, and the key formats of common services.
RULES = [
    Rule("assign", 1, r"[A-Za-z0-9+/_.=-]+", 6, r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20, hint="AKIA"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private-key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", hint="PRIVATE KEY-----"),
    Rule("google", 1, r"AIza[A-Za-z0-9_-]{35}", hint="AIza"),
    Rule("slack", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule("github", 1, r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("web-token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", hint=".eyJ"),
]


def matches(text: Column, rule: Rule) -> Column:
    """Places of all values that ``rule`` finds, in characters.

    Spark returns what matches and what stands between, but no places; these are running sums of both's lengths.
    """
    pattern = rule.before + rule.value
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.array().cast("array<struct<start:int,end:int,rule:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        value = F.regexp_replace(part["hit"], f"^{rule.before}", "") if rule.before else part["hit"]
        own = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule.name).alias("rule")))
        return F.struct(end.alias("at"), F.when(F.char_length(value) >= rule.least, F.concat(done["found"], own)).otherwise(done["found"]).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add)["found"]


def scan_new(texts: DataFrame, ledger: str, rules: list[Rule]) -> None:
    """Scan each distinct ``content`` of ``texts`` by the rules that haven't read it yet, and add that to the ledger."""
    known = texts.sparkSession.read.schema(LEDGER).parquet(ledger).groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("known"))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    # Copies are dropped within each task before anything is shuffled.
    once = texts.groupBy("content").agg(F.first("text").alias("text")).join(known, "content", "left")
    fresh = once.withColumn("rules", F.array_except(names, F.coalesce("known", F.array().cast("array<string>")))).where(F.size("rules") > 0)
    text, found = F.col("text"), []
    for rule in rules:
        likely = F.array_contains("rules", rule.name) & (text.contains(rule.hint) if rule.hint else text.rlike(rule.before + rule.value))
        found.append(F.when(likely, matches(text, rule)))
    fresh.select("content", "rules", F.flatten(F.array_compact(F.array(*found))).alias("found")).write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Add ``secrets`` to every row of ``docs``: an array of ``start``, ``end`` (in characters) and ``kind``.

    Spans are ordered by where they begin, then by the order of ``rules``.  ``docs`` holds
    whatever versions of texts there are; its other columns say where they stand.  ``ledger`` is a
    folder that the first run makes and later ones extend; texts that it knows aren't scanned again.

    NULL and empty texts hold nothing.  Repeated rows, and rows with equal texts, get equal
    results.  An empty table gives no rows.  A column of ``docs`` named ``secrets`` is replaced.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    docs = docs.drop("secrets").withColumn("_content", F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    scan_new(docs.select(F.col("_content").alias("content"), F.coalesce(F.col(text), F.lit("")).alias("text")), ledger, rules)
    rank = F.create_map(*(F.lit(x) for place, rule in enumerate(rules) for x in (rule.name, place)))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    ranked = F.transform(F.flatten(F.collect_set("found")), lambda s: F.struct(s["start"].alias("start"), rank[s["rule"]].alias("rank"), s["end"].alias("end")))
    found = spark.read.schema(LEDGER).parquet(ledger).where(F.size("found") > 0).groupBy(F.col("content").alias("_content")).agg(
        F.array_sort(F.filter(ranked, lambda s: s["rank"].isNotNull())).alias("_found")
    )
    spans = F.transform("_found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kinds[s["rank"]].alias("kind")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return docs.join(found, "_content", "left").withColumn("secrets", F.coalesce(spans, none)).drop("_content", "_found")
