"""Queries without a SQL restatement, checked against plain-Python versions on the real tables."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapwise.operators import metrics as M
from lapwise.operators.splits import exact_quantiles, ranked_within, running_sums, split_by_shares
from lapwise.plans import states, training


def _pdf(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").toPandas()


def test_competitor_threats_match_python(spark, sf01):
    got = {r["state_id"]: r.asDict() for r in states.competitor_threats(spark, sf01).collect()}
    st = _pdf(spark, sf01, "race_states").drop_duplicates("state_id")
    assert len(got) == len(st)
    for _, row in st.iterrows():
        ctx, tyre = row["race_context"], row["tire_state"]
        comps = list(row["competitors"]) if row["competitors"] is not None else []
        rel = [c for c in comps if c["gap_to_us"] is not None and not pd.isna(c["gap_to_us"])
               and abs(c["gap_to_us"]) < 20 and c["position"] != ctx["position"]]
        ahead = [c for c in rel if c["gap_to_us"] > 0]
        behind = [c for c in rel if c["gap_to_us"] < 0]
        if ahead:
            threat = min(ahead, key=lambda c: c["gap_to_us"])["driver"]
        elif behind:
            threat = max(behind, key=lambda c: c["gap_to_us"])["driver"]
        else:
            threat = "None" if not rel else None
        age = tyre["age"]
        target = next((c for c in ahead if age is not None and c["tire_age"] is not None and c["tire_age"] > age + 5), None)
        risk = next((c for c in behind if age is not None and c["tire_age"] is not None and c["tire_age"] < age - 5), None)
        g = got[row["state_id"]]
        assert g["main_threat"] == threat
        assert g["undercut_driver"] == (target["driver"] if target else None)
        assert g["undercut_feasibility"] == (("High" if target["gap_to_us"] < 15 else "Medium") if target else "Low")
        assert g["risk_driver"] == (risk["driver"] if risk else None)
        assert g["risk_level"] == (("High" if abs(risk["gap_to_us"]) < 10 else "Medium") if risk else "Low")


def _json_object(body):
    try:
        v = json.loads(body.strip())
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_parse_decisions_match_python(spark, sf01):
    got = {r["reply_id"]: r for r in states.parse_decisions(spark, sf01).collect()}
    votes = {r["state_id"]: r for r in states.pit_votes(spark, sf01).collect()}
    # collected as rows: 64-bit ids must not pass through floating point
    rep = spark.read.parquet(f"{sf01}/agent_replies.parquet").where("kind = 'decision'").collect()
    assert len(got) == len(rep)
    for r in rep:
        g = got[r["reply_id"]]
        obj = _json_object(r["body"])
        if obj is not None:
            assert g["method"] == "llm"
            d = obj.get("decision")
            assert g["decision"] == (d if isinstance(d, str) else None)
            c = obj.get("confidence")
            ok = isinstance(c, (int, float)) and not isinstance(c, bool)
            assert (g["confidence"] is None) if not ok else math.isclose(g["confidence"], float(c))
        else:
            assert g["method"] == "rule_based"
            v = votes.get(r["state_id"])
            assert g["decision"] == (v["decision"] if v else None)


def test_split_counts_and_determinism(spark, sf01):
    t = training.training_table(spark, sf01)
    s1 = split_by_shares(t, ["race"], ["race", "driver", "lap_number"], ["train", "test"], [0.8, 0.2], 42)
    s2 = split_by_shares(t.repartition(3), ["race"], ["race", "driver", "lap_number"], ["train", "test"], [0.8, 0.2], 42)
    a = {(r["race"], r["driver"], r["lap_number"]): r["split"] for r in s1.collect()}
    b = {(r["race"], r["driver"], r["lap_number"]): r["split"] for r in s2.collect()}
    assert a == b and len(a) == t.count()
    per = s1.groupBy("race").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("k")).collect()
    assert all(abs(r["k"] - 0.2 * r["n"]) <= 1 for r in per)
    s3 = split_by_shares(t, ["race"], ["race", "driver", "lap_number"], ["train", "test"], [0.8, 0.2], 7)
    c = {(r["race"], r["driver"], r["lap_number"]): r["split"] for r in s3.collect()}
    assert c != a


def test_pit_feature_split_shares(spark, sf01):
    s = training.split_pit_features(spark, sf01).toPandas()
    for _, g in s.groupby("should_pit"):
        n = len(g)
        for name, share in [("train", 0.7), ("validation", 0.15), ("test", 0.15)]:
            assert abs((g["split"] == name).sum() - share * n) <= 1


def test_ranks_match_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), F.rand(3).alias("v"))
    r = ranked_within(df, ["g"], ["v"]).toPandas()
    exp = r.groupby("g")["v"].rank(method="first").astype(int)
    assert (r["_rank"].astype(int).values == exp.values).all()
    assert (r.groupby("g")["_n"].first() == r.groupby("g").size()).all()


def test_exact_quantiles_match_numpy(spark):
    df = spark.range(0, 1001).select((F.col("id") % 3).alias("g"), (F.rand(5) * 100).alias("v"))
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    pdf = df.toPandas()
    for g, grp in pdf.groupby("g"):
        assert math.isclose(q[g]["p50"], np.percentile(grp["v"], 50), rel_tol=1e-12)
        assert math.isclose(q[g]["p90"], np.percentile(grp["v"], 90), rel_tol=1e-12)


def test_running_sums_match_cumsum(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("k"), (F.col("id") % 5).alias("x"))
    r = running_sums(df, [F.col("k").desc()], ["x"]).toPandas().sort_values("k", ascending=False)
    assert (r["cum_x"].values == r["x"].cumsum().values).all()


def test_roc_pr_match_python(spark, sf01):
    curves = training.roc_pr_curves(spark, sf01).toPandas()
    f = training._heuristic_scores(spark, sf01).select("score", "should_pit").toPandas()
    P, N = (f["should_pit"] == 1).sum(), (f["should_pit"] == 0).sum()
    pts = [(0.0, 0.0)]
    for t in sorted(f["score"].unique(), reverse=True):
        sel = f["score"] >= t
        pts.append(((sel & (f["should_pit"] == 0)).sum() / N, (sel & (f["should_pit"] == 1)).sum() / P))
    area = sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    roc = curves[curves["curve"] == "roc"]
    assert len(roc) == len(pts)
    assert math.isclose(roc["area"].iloc[0], area, rel_tol=1e-9)


def test_histograms_count_all_rows(spark, sf01):
    h = training.lap_histograms(spark, sf01).toPandas()
    split = training.split_training_laps(spark, sf01).toPandas()
    dry = split[split["compound"].isin(["SOFT", "MEDIUM", "HARD"])]
    for (s, f), g in h.groupby(["split", "feature"]):
        assert len(g) == training.HISTOGRAM_BINS[f]
        assert g["count"].sum() == dry[dry["split"] == s][f].notna().sum()


def test_approx_quartiles_within_rank_error(spark, sf01):
    approx = {r["session_key"]: r for r in training.L.approx_iqr_bounds(training.common.valid(spark, sf01)).collect()}
    v = training.L.dry(training.common.valid(spark, sf01)).select("session_key", "lap_seconds").toPandas()
    for k, g in v.groupby("session_key"):
        vals = np.sort(g["lap_seconds"].values)
        n = len(vals)
        for p, q in [(0.25, approx[k]["q1"]), (0.75, approx[k]["q3"])]:
            ranks = np.where(np.isclose(vals, q))[0] + 1
            assert approx[k]["n_laps"] == n
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_scaler_matches_numpy(spark, sf01):
    split = training.split_sequences(spark, sf01).toPandas()
    stats = {r["feature"]: r for r in training.standardized_features(spark, sf01).collect()}
    train = split[split["split"] == "train"]
    arr = np.array([np.array(w) for w in train["window"]])
    for i, name in enumerate(["lap_number", "tyre_life", "track_temp", "air_temp", "compound", "driver", "race",
                              "prev_in_race"]):
        col = arr[:, :, i].ravel()
        assert math.isclose(stats[name]["mean"], col.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(stats[name]["std"], col.std(), rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(stats["target"]["mean"], train["target"].mean(), rel_tol=1e-12)


def test_ordered_split_follows_order(spark, sf01):
    s = training.ordered_split(spark, sf01).toPandas().sort_values(["driver", "race", "lap_number"])
    n = len(s)
    exp = ["train"] * int(0.7 * n) + ["validation"] * int(0.15 * n)
    exp += ["test"] * (n - len(exp))
    assert list(s["split"]) == exp


def test_label_codes_sorted(spark, sf01):
    codes = training.label_encodings(spark, sf01).toPandas()
    for _, g in codes.groupby("column_name"):
        assert list(g.sort_values("code")["value"]) == sorted(g["value"])
    comp = codes[codes["column_name"] == "compound"].set_index("value")["code"].to_dict()
    assert comp.get("HARD") == 0 and comp.get("MEDIUM") == 1 and comp.get("SOFT") == 2


def test_regression_metrics_match_numpy(spark, sf01):
    m = {r["split"]: r for r in training.regression_metrics(spark, sf01).collect()}
    e = training.prediction_errors(spark, sf01).toPandas()
    for s, g in e.groupby("split"):
        err = g["predicted"] - g["actual"]
        assert math.isclose(m[s]["mae"], err.abs().mean(), rel_tol=1e-9)
        assert math.isclose(m[s]["median_ae"], np.percentile(err.abs(), 50), rel_tol=1e-9)
        assert math.isclose(m[s]["p90_ae"], np.percentile(err.abs(), 90), rel_tol=1e-9)
        sst = ((g["actual"] - g["actual"].mean()) ** 2).sum()
        assert math.isclose(m[s]["r2"], 1 - (err ** 2).sum() / sst, rel_tol=1e-9)


def test_classification_metrics_match_python(spark, sf01):
    r = training.classification_metrics(spark, sf01).first()
    f = training._heuristic_scores(spark, sf01).select("score", "should_pit").toPandas()
    pred = (f["score"] >= 0.5).astype(int)
    y = f["should_pit"]
    tp = int(((pred == 1) & (y == 1)).sum())
    fp = int(((pred == 1) & (y == 0)).sum())
    assert (r["tp"], r["fp"], r["n"]) == (tp, fp, len(f))
    assert math.isclose(r["accuracy"], (pred == y).mean())


def test_metric_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "actual int, predicted int")
    r = M.classification_metrics(df).first()
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and r["f1"] == 0.0 and r["accuracy"] == 1.0


def test_decision_explanations_match_python(spark, sf01):
    got = {r["state_id"]: r for r in states.decision_explanations(spark, sf01).collect()}
    methods = {r["state_id"]: r for r in states.race_decisions(spark, sf01).collect()}
    tyres = {r["state_id"]: r for r in states.tyre_assessment(spark, sf01).collect()}
    votes = {r["state_id"]: r for r in states.pit_votes(spark, sf01).collect()}
    latest = {}
    for r in spark.read.parquet(f"{sf01}/agent_replies.parquet").where("kind = 'decision'").collect():
        parsed = _json_object(r["body"])
        if parsed is not None:
            latest[r["state_id"]] = max(latest.get(r["state_id"], (r["created_at"], -1, {})), (r["created_at"], r["reply_id"], parsed), key=lambda x: x[:2])
    assert set(got) == set(methods)
    for state, row in got.items():
        assert row["method"] == methods[state]["method"] == ("llm" if state in latest else "rule_based")
        if state in latest:
            said = latest[state][2]
            assert [row[k] for k in ("reasoning", "key_factors", "risks", "alternative_strategy")] == [
                said.get(k) for k in ("reasoning", "key_factors", "risks", "alternative_strategy")]
        else:
            v, t, m = votes[state], tyres[state], methods[state]
            assert row["reasoning"] == (f"Decision based on {v['pit_votes']} votes for pit, {v['stay_votes']} for stay out. Key factors: "
                                        f"Telemetry={t['cliff_risk']}, Competitor={m['main_threat']}, RaceControl={m['severity']}")
            assert row["key_factors"][0] == f"Tire condition: {t['score']}/10"
            assert row["risks"] == ("May lose track position" if v["decision"] == "PIT_NOW" else "Tire degradation may worsen")


def test_race_pace_ranking_matches_python(spark, sf01):
    laps = training.split_training_laps(spark, sf01).toPandas()
    means = laps.groupby(["split", "race"])["lap_seconds"].mean().reset_index().sort_values(["split", "lap_seconds", "race"])
    means["rank"] = means.groupby("split").cumcount() + 1
    got = {(r["split"], r["race"]): (r["pace_rank"], r["mean_lap"]) for r in training.race_pace_ranking(spark, sf01).collect()}
    assert len(got) == len(means)
    for r in means.itertuples():
        rank, mean = got[r.split, r.race]
        assert rank == r.rank and math.isclose(mean, r.lap_seconds)
