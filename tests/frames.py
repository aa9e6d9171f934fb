"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _is_list(v) -> bool:
    return hasattr(v, "__len__") and not isinstance(v, (str, bytes))


def _normal(pdf: pd.DataFrame, arrays: set[str]) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if c in arrays or (out[c].dtype == object and out[c].map(_is_list).any()):
            out[c] = out[c].apply(lambda v: None if v is None else ",".join(str(int(x)) for x in list(v)))
        elif out[c].dtype == object and out[c].map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            out[c] = pd.to_datetime(out[c])
        elif str(out[c].dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def spark_frame(df: DataFrame) -> pd.DataFrame:
    arrays = {f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)}
    return _normal(df.toPandas(), arrays)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-9) -> None:
    """Rows of ``df`` equal the statement's rows, as multisets, floats within ``tol``."""
    got = spark_frame(df)
    exp = _normal(con.execute(sql).df(), set())
    cols = list(exp.columns)
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    assert len(got) == len(exp), (len(got), len(exp))
    g = got[cols].sort_values(cols, na_position="first").reset_index(drop=True)
    e = exp[cols].sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        if pd.api.types.is_float_dtype(e[c]) or pd.api.types.is_float_dtype(g[c]):
            g[c] = g[c].astype("float64")
            e[c] = e[c].astype("float64")
        elif pd.api.types.is_integer_dtype(e[c]) or pd.api.types.is_integer_dtype(g[c]):
            g[c] = g[c].astype("Int64")
            e[c] = e[c].astype("Int64")
        elif pd.api.types.is_bool_dtype(e[c]) or pd.api.types.is_bool_dtype(g[c]):
            g[c] = g[c].astype("boolean")
            e[c] = e[c].astype("boolean")
        else:
            g[c] = g[c].astype(object).where(g[c].notna(), None)
            e[c] = e[c].astype(object).where(e[c].notna(), None)
    pd.testing.assert_frame_equal(g, e, check_dtype=False, check_exact=False, rtol=tol, atol=tol)
