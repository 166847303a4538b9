"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = ["manifest_rows", "vcf_lines", "landing_files", "curated_samples", "curated_variants",
          "callable_regions", "documents"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _canon(v, kind: str):
    if v is None:
        return None
    if isinstance(v, float) or kind in ("float", "double"):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return repr(float(np.float32(v))) if kind == "float" else repr(round(float(v), 9))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x, "") for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def spark_rows(df: DataFrame, drop: tuple[str, ...] = ()) -> tuple[list[str], Counter]:
    kinds = {f.name: ("float" if isinstance(f.dataType, T.FloatType) else
                      "double" if isinstance(f.dataType, T.DoubleType) else "")
             for f in df.schema.fields}
    cols = [c for c in df.columns if c not in drop]
    rows = Counter(tuple(_canon(r[c], kinds[c]) for c in cols) for r in df.select(*cols).collect())
    return cols, rows


def duck_rows(con, sql: str, kinds: dict[str, str], drop: tuple[str, ...] = ()
              ) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    out = Counter()
    for r in cur.fetchall():
        out[tuple(_canon(r[i], kinds.get(names[i], "")) for i in keep)] += 1
    return [names[i] for i in keep], out


def compare(spark_df: DataFrame, con, sql: str, drop: tuple[str, ...] = ()) -> str | None:
    """None when equal as multisets of rows, else a short description of the difference."""
    kinds = {f.name: ("float" if isinstance(f.dataType, T.FloatType) else
                      "double" if isinstance(f.dataType, T.DoubleType) else "")
             for f in spark_df.schema.fields}
    s_cols, s = spark_rows(spark_df, drop)
    d_cols, d = duck_rows(con, sql, kinds, drop)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s == d:
        return None
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return (f"rows differ: spark {sum(s.values())}, sql {sum(d.values())}; "
            f"only spark {only_s}; only sql {only_d}")
