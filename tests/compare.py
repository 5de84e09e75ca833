"""Comparing query results with plain SQL."""

import os


def duck(folder, sql):
    """Run SQL with every table of ``folder`` registered as a view; returns pandas."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).df()


def same_rows(spark_df, pdf, key):
    """Compare a Spark result with a pandas frame on the Spark columns, ordered by ``key``."""
    import pandas as pd

    left = spark_df.toPandas()
    cols = list(left.columns)
    right = pdf[cols]
    left = left.sort_values(key).reset_index(drop=True)
    right = right.sort_values(key).reset_index(drop=True)
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(left[c]) or pd.api.types.is_datetime64_any_dtype(right[c]):
            left[c] = pd.to_datetime(left[c]).dt.tz_localize(None).astype("datetime64[us]")
            right[c] = pd.to_datetime(right[c]).dt.tz_localize(None).astype("datetime64[us]")
    pd.testing.assert_frame_equal(left, right, check_dtype=False, check_exact=False)
