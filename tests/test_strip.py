"""The strip shortcut agrees with the white-space expression for every character."""

from pyspark.sql import functions as F

from cohortlake.functions import text as T


def test_strip_shortcut_equals_expression(spark):
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF] + ["\U0001F600"]
    cells = [x for ch in chars for x in (ch, "a" + ch, ch + "a", ch + "a" + ch)] + ["", None]
    df = spark.createDataFrame([(v,) for v in cells], "v string")
    c = F.col("v")
    full = F.regexp_replace(c, T._STRIP_RE, "")
    differ = df.filter(~T.strip(c).eqNullSafe(full)).select("v").collect()
    assert differ == [], [hex(ord(r.v[0])) for r in differ[:10]]
