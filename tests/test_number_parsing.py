"""The plain-number shortcuts of the number parsers and checks agree with the guarding expression."""

from itertools import product

from pyspark.sql import functions as F

from cohortlake.functions import numbers as N

ALPHABET = "0123456789.+-eE"
LONG_FORMS = ["2147483647", "2147483648", "-2147483649", "9223372036854775807",
              "9223372036854775808", "9" * 400, "1e999", "-1e-999", "00.1e01", "-.5e-3"]


def test_shortcut_equals_expression(spark):
    cells = ["".join(p) for n in range(4) for p in product(ALPHABET, repeat=n)] + LONG_FORMS
    df = spark.createDataFrame([(v,) for v in cells] + [(None,)], "v string")
    c = F.col("v")
    pairs = {
        "double": (N.to_double(c), F.regexp_extract(c, N._DECIMAL_RE, 1).try_cast("double")),
        "int": (N.to_int(c), F.regexp_extract(c, N._INTEGER_RE, 1).try_cast("int")),
        "bigint": (N.to_long(c), F.regexp_extract(c, N._INTEGER_RE, 1).try_cast("bigint")),
    }
    checked = F.coalesce(c.rlike(N._INTEGER_RE), F.lit(False))
    assert df.filter(N.is_integer(c) != checked).select("v").collect() == []
    for kind, (fast, guarded) in pairs.items():
        differ = df.filter(~fast.eqNullSafe(guarded)).select("v").collect()
        assert differ == [], (kind, differ[:5])
