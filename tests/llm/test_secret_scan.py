"""Secret scans against a plain search, and what the ledger saves.

All credentials here are made up for the tests.
"""

import re
import tempfile
from dataclasses import replace

from corpora import ODD_TEXTS, prose, table
from pyspark.sql import functions as F

from parcelcap.llm.secret_scan import RULES, findings, read_ledger, running_totals, scan

HEX = "0123456789abcdef" * 3
TEXTS = [
    *ODD_TEXTS,
    f"é😀 password = 'abcdefgh1' then Api_Key:\"{HEX}\" and token=short",
    "password: token = abcdefgh1 secret==abcdefg", f"AKIA{'Q7' * 8} AKIA12 xAKIAAKIA0000000000 {HEX}Z{HEX[:31]} {HEX}",
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----BEGIN PRIVATE KEY-----",
    f"ghp_{'a1' * 18} eyJ{'a' * 12}.eyJ{'b' * 12}.{'c' * 12}",
    " ".join(f"{prose(i, 3)} token=value{i:05d} {'f' * (30 + i % 5)}" for i in range(700)),
]


def plain(text, rules=RULES):
    spans = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.least:
                spans.append((m.start(), order, m.end(), rule.kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def found(df):
    return sorted(((str(r.doc_id), [tuple(s) for s in r.secrets]) for r in df.collect()), key=str)


def test_equals_plain_search_for_all_copies(spark):
    rows = [*enumerate(TEXTS), *((100 + i, text) for i, text in enumerate(TEXTS)), (None, TEXTS[-2]), (3, TEXTS[-2])]
    versions, ledger = table(spark, rows, 5), f"{tempfile.mkdtemp()}/ledger"
    assert scan(versions, ledger) == len({text or "" for text in TEXTS})
    got = findings(versions, ledger)
    assert got.columns == ["doc_id", "key", "length", "secrets"]
    assert found(got) == sorted(((str(i), plain(text)) for i, text in rows), key=str)


def test_only_new_texts_and_new_rule_versions_are_read(spark):
    ledger = f"{tempfile.mkdtemp()}/ledger"
    first, second = table(spark, [*enumerate(TEXTS)]), table(spark, [(1, TEXTS[-4]), (2, "token=brandnew1")])
    scan(first, ledger)
    assert scan(first, ledger) == 0
    assert scan(second, ledger) == 1
    newer = [replace(RULES[0], least=4, version=2), *RULES[1:]]
    assert scan(second, ledger, newer) == 2
    assert read_ledger(spark, ledger).where(F.array_contains("rules", "assign@2")).where(F.size("rules") > 1).count() == 0
    assert found(findings(second, ledger, newer)) == [("1", plain(TEXTS[-4], newer)), ("2", plain("token=brandnew1", newer))]
    assert found(findings(second, ledger)) == [("1", plain(TEXTS[-4])), ("2", plain("token=brandnew1"))]


def test_part_of_a_stopped_scan_is_finished_by_the_next(spark):
    versions, ledger = table(spark, [*enumerate(TEXTS)]), tempfile.mkdtemp()
    scan(versions, f"{ledger}/whole")
    read_ledger(spark, f"{ledger}/whole").where("hex(address) < '8'").write.parquet(f"{ledger}/part")
    assert 0 < scan(versions, f"{ledger}/part") < len(TEXTS)
    assert found(findings(versions, f"{ledger}/part")) == found(findings(versions, f"{ledger}/whole"))


def test_running_totals_over_several_strides(spark):
    for size in (0, 1, 255, 256, 257, 1000):
        steps = [i % 7 for i in range(size)]
        got = spark.createDataFrame([(steps,)], "steps array<int>").select(running_totals(F.col("steps"))).first()[0]
        assert got[:size] == [sum(steps[: i + 1]) for i in range(size)]


def test_empty_table(spark):
    ledger = f"{tempfile.mkdtemp()}/ledger"
    assert scan(table(spark, []), ledger) == 0
    assert findings(table(spark, []), ledger).count() == 0
