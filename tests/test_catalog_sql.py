"""Every report that has a DuckDB statement beside it returns the same rows as that statement."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from feedlens.plans import catalog

FEEDS = ("bio_updates", "demo_updates", "enrol_updates")
# Report functions whose name differs from their statement's name.
FUNCTION_OF = {"panel_scores": "panel_scores_report", "master_preview": "master_preview_report",
               "panel_profile": "panel_profile_report"}
STATEMENTS = sorted(
    name
    for name in (n[: -len("_SQL")].lower() for n in dir(catalog) if n.endswith("_SQL") and not n.startswith("_"))
    if callable(getattr(catalog, FUNCTION_OF.get(name, name), None))
)
ORDERED = {
    "critical_ghosts", "watchlist_ghosts", "top_critical", "repeat_offenders", "master_preview", "top_churn",
    "top_distress", "bottom_compliance", "top_enrolling", "monthly_trend", "seasonal_trend", "monthly_ghost_rates",
    "volume_rank_curve", "churn_frequency", "volume_quantiles", "district_ghost_summary", "district_month_trend",
}


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _rows(df):
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module")
def tables(data_root):
    path = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_its_statement(spark, tables, name):
    path, con = tables
    fn = getattr(catalog, FUNCTION_OF.get(name, name))
    got = fn(spark, path).toPandas()
    want = con.execute(getattr(catalog, name.upper() + "_SQL")).df()
    assert list(got.columns) == list(want.columns)
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w)
    if name not in ORDERED:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    bad = [(x, y) for x, y in zip(g, w) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not bad, bad[:3]
