import datetime as dt
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans import jobs
from tallyhouse.plans.sql import reference_sql

TABLES = ["order_feed", "customer_feed", "prior_customer_dim", "prior_product_dim"]


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, np.floating)) and float(v).is_integer():
        return int(v)
    if isinstance(v, (Decimal, float, np.floating)):
        return format(Decimal(str(v)).normalize(), "f")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _rows(pdf, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for _, r in pdf.iterrows()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expect = con.execute(reference_sql()[name]).df()
    got = getattr(jobs, name)(spark, path).toPandas()
    assert list(got.columns) == list(expect.columns)
    assert _rows(got, got.columns) == _rows(expect, expect.columns)
