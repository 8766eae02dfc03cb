"""Secret scans with a ledger, so that no content is scanned twice by one rule.

Every version of a file or document is addressed by the SHA-256 of its text. The
ledger keeps, for each address, the rules that have read it and what they found.
A scan reads only addresses that some rule, in its present version, hasn't read
yet, and only with those rules; copies are read once. The findings are then
joined back to every path and version that has the text.

Rows of the ledger follow from the text alone. A stopped scan may therefore leave
any part of its rows behind: they are right, and the next scan does the rest.

Null texts count as empty. Rows that repeat a path are versions of it, and each
gets its own findings. Positions count characters, and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap.llm.tables import saved, text_or_empty
from parcelcap.operators.joins import row_count_at_most

#: Unread addresses up to this number are sent to every task, so that texts known to the ledger aren't shuffled.
FEW_ADDRESSES = 200_000
#: Positions that are summed up in one go (see ``running_totals``).
STRIDE = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: all matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    A changed pattern takes a new ``version``, and the next scan reads all texts with it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Formats that their issuers give a prefix of their own.
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

_SPANS = "array<struct<rule:string,start:int,end:int>>"
LEDGER_SCHEMA = f"address binary, rules array<string>, found {_SPANS}"


def address(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def running_totals(steps: Column) -> Column:
    """Sums of the first 1, 2, ... elements. Elements are summed in strides, so long lists take no quadratic time."""

    def totals(values: Column, size: Column) -> Column:
        zero = F.array(F.lit(0))
        return F.aggregate(values, zero, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + size(x))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(STRIDE))
    strides = F.transform(starts, lambda at: totals(F.slice(steps, at, F.lit(STRIDE)), lambda x: x))
    before = totals(strides, lambda sums: F.element_at(sums, -1))
    shifted = F.zip_with(strides, F.slice(before, F.lit(1), F.size(strides)), lambda sums, start: F.transform(F.slice(sums, 2, STRIDE), lambda x: x + start))
    return F.flatten(shifted)


def matches(df: DataFrame, text: str, rule: Rule, wanted: Column, name: str) -> DataFrame:
    """``df`` with the spans of a rule's matches in ``text`` as ``name``; empty where not ``wanted``.

    Splitting a text at the matches gives the stretches between them, and the
    lengths of both give the positions.
    """
    none = F.array().cast(_SPANS)
    groups, whole = f"{name}_groups", f"{name}_whole"
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    df = df.withColumn(groups, F.when(wanted, F.transform(found, F.length)))
    full = found if not rule.group else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    any_long = F.exists(groups, lambda n: n >= rule.least)
    df = df.withColumn(whole, F.when(any_long, F.transform(full, F.length) if rule.group else F.col(groups)))
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    ends = f"{name}_ends"
    df = df.withColumn(ends, F.when(any_long, running_totals(F.zip_with(F.slice(between, F.lit(1), F.size(whole)), whole, lambda a, b: a + b))))
    spans = F.transform(
        F.arrays_zip(groups, whole, ends),
        lambda m: F.struct(m[groups].alias("size"), F.lit(rule.key).alias("rule"), (m[ends] - m[whole]).alias("start"), m[ends].alias("end")),
    )
    kept = F.transform(F.filter(spans, lambda s: s["size"] >= rule.least), lambda s: F.struct(s["rule"], s["start"], s["end"]))
    return df.withColumn(name, F.coalesce(F.when(any_long, kept), none)).drop(groups, whole, ends)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text_column: str = "text") -> int:
    """Read what the ledger lacks, and add it. Returns the number of addresses that were read."""
    spark = versions.sparkSession
    text = text_or_empty(versions, text_column)
    contents = versions.select(address(text).alias("address"), text.alias("content"))
    known = read_ledger(spark, ledger).groupBy("address").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    unread = F.array_except(keys, F.coalesce("known", F.array().cast("array<string>")))
    # One small row for each address, saved since the ledger changes below.
    pending = saved(
        contents.select("address").distinct().join(known, "address", "left").select("address", unread.alias("rules")).where(F.size("rules") > 0),
        "unread-addresses",
    )
    if row_count_at_most(pending, FEW_ADDRESSES):
        contents = contents.join(F.broadcast(pending.select("address")), "address", "left_semi")
    # Copies collapse in each task before the texts are dealt by address.
    rows = contents.dropDuplicates(["address"]).join(pending, "address")
    names = [f"found_{k}" for k in range(len(rules))]
    for rule, name in zip(rules, names):
        rows = matches(rows, "content", rule, F.array_contains("rules", rule.key), name)
    rows.select("address", "rules", F.concat(*names).alias("found")).write.mode("append").parquet(ledger)
    return pending.count()


def findings(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """Every version (all columns but the text) with its ``secrets``: kind, start and end, by start and then by rule."""
    keys, kinds = (F.array(*map(F.lit, names)) for names in ([r.key for r in rules], [r.kind for r in rules]))
    current = F.filter("found", lambda s: F.array_contains(keys, s["rule"]))
    ledger_rows = read_ledger(versions.sparkSession, ledger).select("address", current.alias("found")).where(F.size("found") > 0)
    placed = F.transform(
        F.flatten(F.collect_list("found")),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(keys, s["rule"]).cast("int").alias("rule"), s["end"].alias("end")),
    )
    secrets = F.transform(
        F.array_sort(F.array_distinct(placed)),
        lambda s: F.struct(F.element_at(kinds, s["rule"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    # Saved, so that the join deals both sides anew and Spark can split a text with many copies.
    by_address = saved(ledger_rows.groupBy("address").agg(secrets.alias("secrets")), "secrets")
    others = [versions[name] for name in versions.columns if name != text_column]
    located = versions.select(F.struct(*others).alias("version"), address(text_or_empty(versions, text_column)).alias("address"))
    nothing = F.array().cast(by_address.schema["secrets"].dataType)
    return located.join(by_address, "address", "left").select("version.*", F.coalesce("secrets", nothing).alias("secrets"))


def secrets_text(secrets: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
