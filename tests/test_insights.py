import datetime as dt
import math

import numpy as np

from tablefuse.plans import insights


def lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def test_anomaly_flags_equal_brute_force(spark):
    # Invented histories: one pair with a spike and a dip, one with a zero MAD, one too short.
    rows, n = [], 0
    history = {("A1", "Kumo Swift"): [10, 12, 11, 9, 10, 13, 11, 95, 10, 1],
               ("A1", "Arden Hauler"): [5, 5, 5, 5, 5, 5, 40],
               ("A2", "Kumo Swift"): [3, 300, 3]}
    for (agency, model), counts in history.items():
        for c in counts:
            n += 1
            rows.append((f"f{n}", n, agency, dt.date(2020, 1, 1), model, f" {c:,} "))
    df = spark.createDataFrame(rows, "source_file string, line_no int, agency string, "
                                     "report_month date, make_model string, thefts string")
    got = {(r.line_no, r.direction) for r in insights.count_anomaly_flags(df).collect()}
    want, n = set(), 0
    for (agency, model), counts in history.items():
        xs = [math.log1p(c) for c in counts]
        med = lower_median(xs)
        mad = lower_median([abs(x - med) for x in xs])
        mean_dev = sum(abs(x - med) for x in xs) / len(xs)
        spread = mad if mad > 0 else mean_dev * 1.2533 * 0.6745
        for x in xs:
            n += 1
            if len(xs) >= 6 and spread > 0:
                z = 0.6745 * (x - med) / spread
                if abs(z) > 3.5:
                    want.add((n, "high" if z > 0 else "low"))
    assert got == want and {d for _, d in got} == {"high", "low"}


def test_forecast_equals_least_squares_with_seasonal_factor(spark):
    rows = []
    for origin, base, slope in [("Eastland", 100.0, 3.0), ("Westland", 50.0, -1.0)]:
        for i in range(30):
            y, m = 2018 + i // 12, i % 12 + 1
            rows.append((dt.date(y, m, 1), origin, int(base + slope * i + (10 if m == 7 else 0)), 1))
    monthly = spark.createDataFrame(rows, "report_month date, origin string, total_thefts long, agencies long")
    got = {r.origin: r for r in insights.theft_count_forecast(monthly, window_months=24).collect()}
    for origin in ["Eastland", "Westland"]:
        ser = [(d, y) for d, o, y, _ in rows if o == origin]
        t = np.array([d.year * 12 + d.month - 1 for d, _ in ser], dtype=float)
        y = np.array([v for _, v in ser], dtype=float)
        recent = t > t.max() - 24
        slope, intercept = np.polyfit(t[recent], y[recent], 1)
        fitted = np.maximum(intercept + slope * t, 0.0)
        t_next = t.max() + 1
        same_month = (t % 12) == (t_next % 12)
        season = np.mean(y[same_month] / fitted[same_month])
        want = max(intercept + slope * t_next, 0.0) * season
        r = got[origin]
        assert abs(r.forecast_thefts - round(want, 1)) < 0.051
        assert r.forecast_month == dt.date(2020, 7, 1) and r.months_used == 24
        assert r.naive_forecast == y[-1]


def test_forecast_backtest_is_the_forecast_made_a_month_earlier(spark):
    # Invented series with a strong season.
    rows = [(dt.date(2018 + i // 12, i % 12 + 1, 1), "Eastland", 100 + 2 * i + (80 if i % 12 == 5 else 0), 1) for i in range(30)]
    schema = "report_month date, origin string, total_thefts long, agencies long"
    now = insights.theft_count_forecast(spark.createDataFrame(rows, schema)).first()
    before = insights.theft_count_forecast(spark.createDataFrame(rows[:-1], schema)).first()
    last = rows[-1][2]
    assert abs(now.backtest_ape_pct - 100 * abs(before.forecast_thefts - last) / last) < 0.05
    assert now.naive_backtest_ape_pct == round(100 * abs(rows[-2][2] - last) / last, 2)


def test_origin_guess_held_out_brand_accuracy(spark):
    # Invented catalogue: model family words are shared by the brands of one origin,
    # so a brand missing from the lookup can be placed by its families.
    families = {"Eastland": ["Swift", "Lite", "Ardent"], "Westland": ["Hauler", "Mono", "Trail"],
                "Midland": ["Uno", "Vela", "Cargo"]}
    brands = {"Eastland": ["Kumo", "Sora", "Tenka"], "Westland": ["Arden", "Brook", "Hale"],
              "Midland": ["Orla", "Pesca", "Quin"]}
    matched, held = [], []
    n = 0
    for origin, names in brands.items():
        for b_i, brand in enumerate(names):
            for fam in families[origin]:
                for variant in ["", " (Long)", " Coupe"]:
                    n += 1
                    row = (f"f{n}", n, f"{brand} {fam}{variant}", brand, origin)
                    (held if b_i == 2 else matched).append(row)
    m = spark.createDataFrame(matched, "source_file string, line_no int, make_model string, "
                                       "car_brand string, country_of_origin string")
    u = spark.createDataFrame([r[:3] for r in held], "source_file string, line_no int, make_model string")
    truth = {r[1]: r[4] for r in held}
    got = insights.origin_guess(m, u, use_words=True).collect()
    assert len(got) == len(held)
    accuracy = sum(r.guessed_origin == truth[r.line_no] for r in got) / len(got)
    majority = max(sum(1 for v in truth.values() if v == o) for o in brands) / len(truth)
    assert accuracy >= 0.9 > majority
    assert all(0.0 < r.confidence <= 1.0 for r in got)


def test_origin_guess_by_normal_form_is_on_by_default(spark):
    # Invented rows: a lower-case spelling of a known model matches no brand case-sensitively.
    m = spark.createDataFrame([("a", 1, "Kumo Swift", "Kumo", "Eastland"),
                               ("a", 2, "Kumo Swift", "Kumo", "Eastland"),
                               ("a", 3, "Arden Mono", "Arden", "Westland")],
                              "source_file string, line_no int, make_model string, car_brand string, "
                              "country_of_origin string")
    u = spark.createDataFrame([("b", 1, " kumo  SWIFT"), ("b", 2, "Zed Mono"), ("b", 3, None)],
                              "source_file string, line_no int, make_model string")
    got = {r.line_no: (r.guessed_origin, r.method) for r in insights.origin_guess(m, u).collect()}
    assert got == {1: ("Eastland", "same_model"), 2: (None, None), 3: (None, None)}


def test_sampled_shares_full_sample_is_exact_and_sample_is_close(spark, data_root):
    import os

    from tablefuse.plans import facts, reports
    from tablefuse.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    enriched = facts.enriched_facts(t.theft_reports, t.brand_origins).cache()
    exact = {r.origin: r.share_pct for r in reports.share_by_origin(enriched).collect()}
    full = {r.origin: r for r in reports.sampled_origin_shares(enriched, fraction=1.0).collect()}
    assert {o: round(r.share_pct, 9) for o, r in full.items()} == {o: round(v, 9) for o, v in exact.items()}
    assert all(r.share_se_pct == 0 for r in full.values())
    part = reports.sampled_origin_shares(enriched, fraction=0.2).collect()
    assert all(abs(r.share_pct - exact[r.origin]) <= 4 * r.share_se_pct + 1e-9 for r in part)
