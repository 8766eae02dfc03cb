"""Scalar rules on hand-made values."""

from __future__ import annotations

import pytest

from parcelcap import functions as X


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_area_of_common_and_roster_rule(spark):
    df = one_column(spark, ["A12", "A_1", "ar51", "FW_2 ", None, "취소"], "code STRING")
    rows = df.select(X.area_of("code").alias("a"), X.area_of("code", True).alias("r")).collect()
    assert [(r.a, r.r) for r in rows] == [
        ("A", "A"), ("A_", "A"), ("ar", "ar"), ("FW_ ", "FW "), (None, None), ("취소", "취소"),
    ]


def test_first_sector_id(spark):
    lists = ["[12, 3]", '["12"]', "[]", None, "[12,13]", " [ 7 , 1 ] ", "[12", '["x"]', "[null, 3]"]
    df = one_column(spark, lists, "s STRING")
    got = [r[0] for r in df.select(X.first_sector_id("s")).collect()]
    assert got == [12, 12, None, None, 12, 7, None, None, None]


def test_json_text_of_delivery_date(spark):
    docs = [
        "{}", '{"delivery_date": null}', '{"delivery_date": "20240604"}', '{"delivery_date": 20240604}',
        '{"delivery_date": "2024-06-04"}', None, '{"delivery_date": "2024', '{"channel": "app"}',
    ]
    df = one_column(spark, docs, "m STRING")
    got = [r[0] for r in df.select(X.json_text("m", "delivery_date")).collect()]
    assert got == [None, None, "20240604", "20240604", "2024-06-04", None, None, None]


def test_only_valid_json_is_read(spark):
    # Broken on purpose, for the test.
    invalid = [
        "{'a':'20240604'}", '{"a":"x\ty"}', "['12']", "[12", "1 2", "1,2", "1],[2", '{"a":1}}', '{"a":1} {"b":2}', "", "tru", "01",
        '{"a":"\\q"}', '{"v":1},{"w":2}', '1,"\x01end"',
    ]
    valid = ["{}", " [ 7 ,\t1 ] ", '{"a":1,"a":2}', '"x"', "null", "-1.5e3", '{"a":"it\'s \\"so\\" \\u00e9"}', '{"memo":"' + "é y\\n" * 20000 + '"}']
    got = one_column(spark, [*invalid, *valid, None], "t STRING").select(X.valid_json("t")).collect()
    assert [r[0] for r in got] == [False] * len(invalid) + [True] * len(valid) + [None]


@pytest.mark.parametrize(
    "available, per_parcel, expected",
    [(19500.0, 400.0, 48), (0.0, 400.0, 0), (19500.0, 0.0, 0), (19500.0, float("nan"), 0),
     (19500.0, -400.0, -49), (19500.0, None, 0), (19500.0, float("inf"), 0), (None, 400.0, 0),
     # No finite quotient: nothing is known about the capacity.
     (54.0, 3e-307, 0)],
)
def test_max_capacity(spark, available, per_parcel, expected):
    df = spark.createDataFrame([(available, per_parcel)], "a DOUBLE, p DOUBLE")
    assert df.select(X.max_capacity("a", "p")).first()[0] == expected


def test_clock_text(spark):
    df = one_column(spark, [19500, 0, 59, 3600 * 30 + 61, -19500, None], "s BIGINT")
    got = [r[0] for r in df.select(X.clock_text("s")).collect()]
    assert got == ["05:25:00", "00:00:00", "00:00:59", "30:01:01", "-05:25:00", None]


def test_time_arithmetic_ignores_session_time_zone(spark):
    # 2024-03-10 02:00 does not exist in New York; wall-clock arithmetic must not care.
    df = spark.sql(
        "SELECT timestamp_ntz'2024-03-10 01:30:00' AS a, timestamp_ntz'2024-03-10 03:30:00.75' AS b"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(
            X.seconds_between("a", "b").alias("s"),
            X.seconds_between("b", "a").alias("neg"),
            X.clock_micros("b").alias("c"),
            X.clock_seconds("b").alias("cs"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.s, r.neg, r.c, r.cs) == (7200, -7200, (3 * 3600 + 30 * 60) * 1_000_000 + 750_000, 3 * 3600 + 30 * 60)


def test_weekday_and_local_date(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-06-02 15:30:00' AS t")
    r = df.select(X.local_date("t", 9).alias("d"), X.weekday_name(X.to_local("t", 9)).alias("w")).first()
    assert str(r.d) == "2024-06-03" and r.w == "monday"


def test_available_seconds(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2024-05-01 18:00:00' AS lo, timestamp_ntz'2024-05-01 18:35:00' AS fd, "
        "timestamp_ntz'2024-05-02 18:00:00' AS late"
    )
    r = df.select(X.available_seconds("lo", "fd").alias("a"), X.available_seconds("lo", "late").alias("b")).first()
    assert (r.a, r.b) == (86400 - 18 * 3600 - 35 * 60, 0)


def test_to_number(spark):
    df = one_column(spark, ["12.5", "x", None, "NaN"], "s STRING")
    assert [r[0] for r in df.select(X.to_number("s")).collect()] == [12.5, None, None, None]


def test_date_key_and_duration(spark):
    df = spark.sql("SELECT date'2024-06-04' AS d, 19500 AS s")
    r = df.select(X.date_key("d").alias("k"), X.as_duration("s").alias("i")).first()
    assert r.k == "20240604" and r.i.total_seconds() == 19500


def test_encode_then_decode_gives_back_the_text(spark):
    from parcelcap.plans.training import decode, encode, fit_vocabulary

    df = spark.createDataFrame([("AR",), ("ar",), ("FW_",), ("AR",)], "area STRING")
    vocab = fit_vocabulary(df, "area")
    assert [(r.area, r.code) for r in vocab.orderBy("code").collect()] == [("AR", 0), ("FW_", 1), ("ar", 2)]
    back = decode(encode(df, vocab, "area", "area_code").drop("area"), vocab, "area_code", "area")
    assert sorted(r.area for r in back.collect()) == ["AR", "AR", "FW_", "ar"]


def test_only_whole_json_values_are_valid(spark):
    texts = {"[12]": True, "[12] x": False, '{"a":1,"a":2}': True, '{"a":1} x': False, '{"a":1': False, "": False, "[]": True, '{"a":"]}"}': True, "[1],[2]": False, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in df.select("t", X.valid_json("t").alias("v")).collect()} == texts
    read = df.select(X.first_sector_id("t").alias("first"), X.json_text("t", "a").alias("a"), "t").collect()
    assert {r.t: r.first for r in read if r.first is not None} == {"[12]": 12}
    assert {r.t for r in read if r.a is not None} == {'{"a":1,"a":2}', '{"a":"]}"}'}
