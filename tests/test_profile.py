import math

import pandas as pd
import pytest

from cadenza import jobs
from cadenza.operators.profile import first_last_rows, profile
from cadenza.operators.quantiles import exact_quantiles


def _expected(pdf: pd.DataFrame, spark_types: dict) -> dict:
    out = {}
    for c in pdf.columns:
        s = pdf[c]
        if spark_types[c] == "double":
            s = s.astype("float64")
        nonnull = s.dropna()
        out[(c, "count")] = float(len(nonnull))
        out[(c, "nulls")] = float(len(s) - len(nonnull))
        out[(c, "distinct")] = float(nonnull.nunique())
        if spark_types[c] == "double":
            out[(c, "mean")] = nonnull.mean() if len(nonnull) else None
            out[(c, "std")] = nonnull.std(ddof=1) if len(nonnull) > 1 else None
            out[(c, "min")] = nonnull.min() if len(nonnull) else None
            out[(c, "max")] = nonnull.max() if len(nonnull) else None
            for q, name in ((0.25, "25%"), (0.5, "50%"), (0.75, "75%")):
                out[(c, name)] = nonnull.quantile(q) if len(nonnull) else None
    as_tuples = pdf.astype(object).where(pdf.notna(), None).apply(tuple, axis=1)
    out[("*", "duplicates")] = float(as_tuples.duplicated().sum())
    return out


def _close(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    pdf = pd.read_parquet(f"{folder}/track_facts.parquet")
    df = spark.read.parquet(f"{folder}/track_facts.parquet")
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    want = _expected(pdf, types)
    got = {(r.column_name, r.metric): r.value for r in jobs.integrity_report(spark, folder).collect()}
    assert set(got) == set(want)
    bad = {k: (got[k], want[k]) for k in want if not _close(got[k], want[k])}
    assert not bad


def test_quartiles_interpolate(spark):
    long = spark.createDataFrame([("a", float(v)) for v in (4, 1, 3, 2)] + [("b", 7.0)],
                                 "feature string, value double").repartition(3)
    got = {(r.feature, r.q): r.value for r in exact_quantiles(long, [0.25, 0.5, 0.75]).collect()}
    assert got == {("a", 0.25): 1.75, ("a", 0.5): 2.5, ("a", 0.75): 3.25,
                   ("b", 0.25): 7.0, ("b", 0.5): 7.0, ("b", 0.75): 7.0}


def test_profile_nan_counts_as_null_and_duplicates(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), "x"), (None, "x"), (None, "x")],
                               "v double, s string")
    got = {(r.column_name, r.metric): r.value for r in profile(df).collect()}
    assert got[("v", "count")] == 1 and got[("v", "nulls")] == 3
    assert got[("v", "std")] is None and got[("v", "50%")] == 1.0
    assert got[("*", "duplicates")] == 1.0


def test_first_last_rows(spark):
    df = spark.createDataFrame([(f"t{i}",) for i in range(12)], "track_id string")
    got = sorted((r.part, r.position, r.track_id)
                 for r in first_last_rows(df, "track_id").collect())
    assert got[:2] == [("head", 1, "t0"), ("head", 2, "t1")]
    assert ("tail", 1, "t9") in got and len(got) == 10


def test_approximate_profile_is_close(spark, sf001):
    df = spark.read.parquet(f"{sf001}/track_facts.parquet")
    exact = {(r.column_name, r.metric): r.value for r in profile(df).collect()}
    approx = {(r.column_name, r.metric): r.value for r in profile(df, approximate=True).collect()}
    assert set(exact) == set(approx)
    for key, want in exact.items():
        got = approx[key]
        if want is None:
            assert got is None
        elif key[1] == "distinct":
            assert abs(got - want) <= 0.05 * want + 1
        elif key[1] in ("25%", "50%", "75%"):
            col = key[0]
            lo, hi = exact[(col, "min")], exact[(col, "max")]
            assert lo <= got <= hi
        else:
            assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


def test_profile_of_a_column_with_one_frequent_value(spark):
    df = spark.range(20_000).selectExpr("if(id % 10 = 0, cast(id AS double), 7.5) AS skewed", "cast(id AS string) AS name",
                                        "cast(NULL AS double) AS nothing").repartition(5)
    report = profile(df)
    got = {(r.column_name, r.metric): r.value for r in report.collect()}
    values = pd.Series([float(i) if i % 10 == 0 else 7.5 for i in range(20_000)])
    assert [got["skewed", q] for q in ("25%", "50%", "75%")] == list(values.quantile([0.25, 0.5, 0.75]))
    assert got["skewed", "distinct"] == 2001 and got["name", "distinct"] == 20_000 and got["nothing", "distinct"] == 0
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # no row is copied per column


@pytest.mark.parametrize("quantile", [0.0, 0.1, 0.37, 0.9, 1.0])
def test_quantiles_of_repeated_values(spark, quantile):
    values = [1.0] * 50 + [2.0, 4.0, 8.0] + [9.0] * 7
    long = spark.createDataFrame([("a", v) for v in values], "feature string, value double").repartition(4)
    row = exact_quantiles(long, [quantile]).first()
    assert math.isclose(row.value, pd.Series(values).quantile(quantile))
