"""Permutation importance against a brute-force NumPy version, and the
report's exclusion and ranking rules."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pandas as pd

from riskloom.operators import importance
from riskloom.operators.scoring import TermsScorer
from riskloom.plans.common import encounters, terms_scorer
from riskloom.sources.tables import STANDARD_FEATURES, read_table


def _auc(s, y):
    keep = ~np.isnan(s)
    s, y = s[keep], y[keep]
    pos, neg = s[y == 1], s[y != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    total = 0.0
    for v in pos:
        total += (neg < v).sum() + 0.5 * (neg == v).sum()
    return total / (len(pos) * len(neg))


def _score(df, terms):
    z = np.full(len(df), terms["(intercept)"])
    for col, (w, fill) in terms["num"].items():
        v = df[col].astype(float).to_numpy()
        v = np.where(np.isnan(v), np.nan if fill is None else fill, v)
        z = z + w * v
    return 1 / (1 + np.exp(-z))


def test_matches_brute_force(spark, small):
    enc = pd.read_parquet(os.path.join(small, "hospital_encounters.parquet"))
    t = pd.read_parquet(os.path.join(small, "risk_model_terms.parquet"))
    t = t[t.model_id == 1]
    terms = {"(intercept)": float(t[t.term == "(intercept)"].weight.sum()),
             "num": {r.term: (r.weight, None if pd.isna(r.fill) else r.fill)
                     for r in t.itertuples() if r.term != "(intercept)"}}
    y = enc.READMISSION_30.fillna(0).to_numpy()
    base = _auc(_score(enc, terms), y)
    want = {}
    for f in terms["num"]:
        d = []
        for r in range(8):
            order = sorted(range(len(enc)), key=lambda i: hashlib.md5(
                f"42:{r}:{enc.row_id.iloc[i]}".encode()).hexdigest())
            moved = enc.copy()
            vals = enc[f].to_numpy()[order]
            new = np.empty_like(vals)
            new[np.array(order)] = np.roll(vals, -1)
            moved[f] = new
            d.append(base - _auc(_score(moved, terms), y))
        want[f] = (np.mean(d), np.std(d))
    scorer = TermsScorer.from_table(read_table(spark, small, "risk_model_terms"), 1)
    got = importance.permutation_importance(read_table(spark, small, "hospital_encounters"),
                                            scorer, STANDARD_FEATURES).toPandas()
    got = got.set_index("Feature")
    for f, (m, s) in want.items():
        # NumPy and the JVM may round exp() differently, which can split a tie.
        assert abs(got.loc[f, "Importance"] - m) < 1e-5 and abs(got.loc[f, "Std"] - s) < 1e-5
    unused = [f for f in STANDARD_FEATURES if f not in want]
    assert (got.loc[unused, "Importance"] == 0).all()


def test_report_excludes_location_and_keeps_null_names(spark):
    df = spark.createDataFrame([("CITY_x", 0.9), ("zip", 0.8), ("ETHNICITY_y", 0.7), ("AGE", 0.1),
                                (None, 0.05)], "Feature string, Importance double")
    got = [r.Feature for r in importance.rank_report(df, 20).collect()]
    assert got == ["AGE", None]


def test_permutation_keeps_each_columns_values(spark):
    from pyspark.sql import functions as F
    # Made-up rows with repeated values and nulls.
    rows = [(i, float(i % 7) if i % 5 else None, "abc"[i % 3]) for i in range(200)]
    df = spark.createDataFrame(rows, "row_id long, AGE double, GENDER string")
    perm = importance._permuted(df, ["AGE", "GENDER"], "row_id", 3, 42).toPandas()
    for r, part in perm.groupby("_r"):
        def clean(v):
            return None if v is None or v != v else v
        moved = [(clean(n["AGE"]), n["GENDER"]) for n in part["_next"]]
        own = [(clean(a), g) for a, g in zip(part.AGE, part.GENDER)]
        assert len(part) == 200 and Counter(moved) == Counter(own)


def test_scores_are_grouped_by_numbers(spark, small, monkeypatch):
    grouped, roc_auc = [], importance.roc_auc
    monkeypatch.setattr(importance, "roc_auc", lambda df, *a, by: grouped.append([df.schema[c].dataType.simpleString() for c in by]) or roc_auc(df, *a, by=by))
    importance.permutation_importance(encounters(spark, small), terms_scorer(spark, small), ["AGE", "LOS"], repeats=2)
    assert grouped == [["int"]]


def test_permuted_rows_are_shuffled_once(spark):
    # Keys repeat and one is missing: every value still moves to exactly one row.
    rows = [(None if i == 7 else i % 40, float(i)) for i in range(60)]
    moved = importance._permuted(spark.createDataFrame(rows, "id long, v double"), ["v"], "id", 2, 42)
    plan = moved._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum(" Exchange " in f" {line.strip(' :+-')}" and "Aggregate" not in below for line, below in zip(plan, plan[1:])) == 1
    for r in range(2):
        assert sorted(x._next.v for x in moved.filter(f"_r = {r}").collect()) == [v for _, v in rows]


def test_permuted_rows_move_without_hashes_or_copies(spark, capsys):
    # Made-up rows: keys repeat or are missing, and some rows have no value at all.
    rows = [(None if i % 9 == 4 else i // 2, None if i % 5 < 2 else float(i % 11), None if i % 5 < 2 else "abc"[i % 3]) for i in range(90)]
    moved = importance._permuted(spark.createDataFrame(rows, "id long, v double, t string"), ["v", "t"], "id", 2, 42)
    moved.explain("formatted")
    shuffled = re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert ["id", "v", "t", "_r"] in [re.sub(r"#\d+L?", "", names).split(", ") for names in shuffled]

    def place(r, row):
        key = "" if row[0] is None else hashlib.md5(f"42:{r}:{row[0]}".encode()).hexdigest()
        return key, row[1] is not None, row[1] or 0.0, row[2] or ""
    for r in range(2):
        order = sorted(rows, key=lambda row: place(r, row))
        want = Counter((row, after[1:]) for row, after in zip(order, order[1:] + order[:1]))
        assert Counter(((x.id, x.v, x.t), tuple(x._next)) for x in moved.filter(f"_r = {r}").collect()) == want
