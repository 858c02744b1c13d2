"""Routing and type-text laws on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtide.functions import naming, types

TABLES = [
    ("orders", "orders", None),
    ("orders_07", "orders", "07"),
    ("orders_20210409", "orders", "20210409"),
    ("orders_new", "orders", None),
    ("orders_07_new", "orders", "07"),
    ("orders_new_07", "orders_new", "07"),
    ("log_2021_04", "log_2021", "04"),
    ("md5", "md5", None),
    ("t_1_1", "t_1", "1"),
    ("t_12_1", "t_12", "1"),
    ("user_news_new", "user_news", None),
    ("orders_NEW", "orders_NEW", None),
    ("events_20260301", "events", "20260301"),
]


def test_table_routing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TABLES], "t string")
    got = {r.t: (r.tbl, r.dt) for r in df.select("t", naming.logical_table("t").alias("tbl"), naming.table_shard("t").alias("dt")).collect()}
    assert got == {t: (tbl, dt) for t, tbl, dt in TABLES}


def test_shadow_suffix_only_at_end(spark):
    df = spark.createDataFrame([("orders_new_07",), ("orders_new",), ("a_new_new",)], "t string")
    assert [r.b for r in df.select(naming.base_table("t").alias("b")).collect()] == ["orders_new_07", "orders", "a_new"]


def test_database_routing(spark):
    df = spark.createDataFrame([("shop_01", "orders_05"), ("shop", "users"), ("shop_02", "users"), ("shop", "t_3_new")], "d string, t string")
    got = [
        (r.db, r.dt)
        for r in df.select(naming.routed_database("d").alias("db"), naming.database_and_table_shard("d", "t").alias("dt")).collect()
    ]
    assert got == [("shop", "01_05"), ("shop", None), ("shop", "02"), ("shop", "3")]


TYPES = [
    ("int(11)", 4, 11, 0, True, "int"),
    ("int(10) unsigned", 4, 10, 0, False, "bigint"),
    ("int(10) unsigned zerofill", 4, 10, 0, False, "bigint"),
    ("tinyint(1)", -6, 1, 0, True, "int"),
    ("bigint(20)", -5, 20, 0, True, "bigint"),
    ("bigint(20) unsigned", -5, 20, 0, False, "decimal(20,0)"),
    ("decimal", 3, 38, 18, True, "decimal(38,18)"),
    ("decimal(10)", 3, 10, 0, True, "decimal(10,0)"),
    ("decimal(10,2)", 3, 10, 2, True, "decimal(10,2)"),
    ("decimal(10,2) unsigned", 3, 10, 2, False, "decimal(10,2)"),
    ("numeric(8, 3)", 2, 8, 3, True, "decimal(8,3)"),
    ("decimal(65,30)", 3, 65, 30, True, "string"),
    ("double(10,2)", 8, 0, 0, True, "double"),
    ("bit(1)", -7, 1, 0, True, "boolean"),
    ("bit(8)", -7, 8, 0, True, "bigint"),
    ("varchar(255)", 12, 255, 0, True, "string"),
    ("json", 12, 0, 0, True, "string"),
    ("date", 91, 0, 0, True, "date"),
    ("time", 92, 0, 0, True, "string"),
    ("datetime(6)", 93, 6, 0, True, "timestamp_ntz"),
    ("blob", 2004, 0, 0, True, "binary"),
    (" DECIMAL(12,2) ", 3, 12, 2, True, "decimal(12,2)"),
]


def test_type_descriptions_and_mapping(spark):
    df = spark.createDataFrame([(t, j) for t, j, *_ in TYPES], "t string, j int")
    t, j = F.col("t"), F.col("j")
    got = {
        r.t: (r.p, r.s, r.signed, r.st)
        for r in df.select(
            "t", types.precision(t).alias("p"), types.scale(t).alias("s"), types.signed(t).alias("signed"),
            types.spark_type(t, j).alias("st"),
        ).collect()
    }
    assert got == {t: (p, s, sg, st) for t, _, p, s, sg, st in TYPES}


@pytest.mark.parametrize(
    "text,type_name,expected",
    [
        ("0000-00-00 00:00:00", "timestamp_ntz", None),
        ("4294967295", "int", None),
        ("18446744073709551615", "decimal(20,0)", "18446744073709551615"),
        ("1", "boolean", True),
    ],
)
def test_typed_values(spark, text, type_name, expected):
    v = spark.createDataFrame([(text,)], "v string").select(types.typed(F.col("v"), type_name).alias("x")).first().x
    assert (str(v) if type_name.startswith("decimal") and v is not None else v) == expected


def test_blob_text_becomes_latin1_bytes(spark):
    v = spark.createDataFrame([("ÿçA",)], "v string").select(types.typed(F.col("v"), "binary").alias("x")).first().x
    assert bytes(v) == b"\xff\xe7A"


def test_safe_names():
    assert naming.is_safe_name("shop_01") and not naming.is_safe_name("../etc") and not naming.is_safe_name("_changelog")
