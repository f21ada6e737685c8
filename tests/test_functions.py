"""Column expressions on tricky text (all values are made up)."""

from pyspark.sql import functions as F

from tidyhouse.functions.parse import attribute, first_tag, flag, last_login
from tidyhouse.functions.text import squash_space, strip_controls, strip_space, word_tokens


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("s")).alias("r")).first().r


def test_text_helpers(spark):
    assert _one(spark, squash_space, "  Big\tData \n Project  ARCHIVE ") == "big data project archive"
    assert _one(spark, word_tokens, "Ünïcode-Team: v2 / v2!") == ["ünïcode", "team", "v2"]
    assert _one(spark, strip_controls, "a\nb\tc\r") == "abc"
    assert _one(spark, strip_space, "  license \t") == "license"


def test_flags_and_logins(spark):
    df = spark.createDataFrame([("T",), ("F",), ("t",), ("Y",), (None,)], "s string")
    assert [r.f for r in df.select(flag(F.col("s")).alias("f")).collect()] == [True, False, None, None, None]
    attrs = spark.createDataFrame(
        [([("lastAuthenticationTimestamp", "1000"), ("lastAuthenticationTimestamp", "x"),
           ("lastAuthenticationTimestamp", "3000"), ("other", "9999")],)],
        "a array<struct<name: string, value: string>>",
    )
    ts = attrs.select(last_login(F.col("a")).alias("t")).first().t
    assert ts.second == 3


def test_first_tag_attribute(spark):
    body = "<P CLASS='x' data-totalsize='12'>a</p><p data-totalsize=\"99\">"
    df = spark.createDataFrame([(body,)], "s string")
    r = df.select(attribute(first_tag(F.col("s"), "p"), "data-totalsize").alias("v")).first().v
    assert r == "12"
    none = spark.createDataFrame([("<param data-totalsize='1'>",)], "s string")
    assert none.select(first_tag(F.col("s"), "p").alias("v")).first().v is None
