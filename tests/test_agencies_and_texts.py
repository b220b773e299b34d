"""Jobs that SQL states badly or not at all, against plain Python on made-up rows, and the exact edges of time spans."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from tablefuse.plans import agencies, facts, jobs, storage
from tablefuse.plans.agencies import level_starts
from tablefuse.sources.tables import Tables

T0, US = dt.datetime(2020, 1, 1), dt.timedelta(microseconds=1)
REPORTS = "source_file string, line_no int, agency string, report_month date, loaded_at timestamp, state string, rank string, make_model string, model_year string, thefts string"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def near_brands(text, brands):
    """{(listed name, distance)} of the brands nearest to the text's first words."""
    form = lambda s: " ".join(w for w in s.replace(" ", " ").lower().split(" ") if w)
    words, found = form(text).split(" "), set()
    for brand in brands:
        if not (name := form(brand)) or len(name.split(" ")) > len(words) or not words[0]:
            continue
        d = edit_distance(name, " ".join(words[:len(name.split(" "))]))
        if d <= (2 if len(name) >= 8 else 1 if len(name) >= 4 else 0):
            found.add((brand.strip("  "), d))
    return {x for x in found if x[1] == min(d for _, d in found)}


def misspelt(rng, name):
    """The name with up to three characters wrong."""
    for _ in range(int(rng.integers(4))):
        at, letter = int(rng.integers(len(name) + 1)), str(rng.choice(list("aeé xr")))
        name = [name[:at] + letter + name[at:], name[:at] + letter + name[at + 1:], name[:at] + name[at + 1:]][int(rng.integers(3))]
    return name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spelling_suggestions_for_unmatched_rows(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    texts = [r[0] for r in facts.unmatched_facts(t.theft_reports, t.brand_origins).select("make_model").collect() if r[0]]
    brands = [r[0] for r in t.brand_origins.select("car_brand").collect() if r[0]]
    got = {(r.make_model, r.car_brand, r.distance) for r in jobs.brand_spelling_suggestions(spark, t.base_dir).collect()}
    assert got == {(x, *b) for x in set(texts) for b in near_brands(x, brands)}


def slow_levels(values, penalty):
    """The cheapest cut among all cuts; of equal ones that with fewer, then with earlier starts."""
    n = len(values)

    def cost(starts):
        return sum(((p := values[a:b]) - p.mean()) @ (p - p.mean()) + penalty for a, b in zip(starts, [*starts[1:], n], strict=True))

    return min(((round(cost([0, *c]), 7), k, [0, *c]) for k in range(n) for c in combinations(range(1, n), k)))[2]


def test_levels_match_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(150):
        n = int(rng.integers(1, 10))
        values = np.log1p(rng.choice([0, 1, 5, 80, 81, 4000], n).astype(float))
        assert level_starts(values, 3.0) == slow_levels(values, 3.0)


def test_level_shifts_of_agencies(spark):
    rows = [("a", dt.date(2020, m, 1), 10 if m < 6 else 9000) for m in range(1, 13) if m != 3] + [("a", dt.date(2020, 1, 1), 2), ("b", dt.date(2020, 1, 1), 7), ("b", dt.date(2020, 2, 1), None)]
    got = agencies.agency_level_shifts(spark.createDataFrame(rows, "agency string, report_month date, thefts bigint")).collect()
    assert sorted(map(tuple, got)) == [("a", 1, dt.date(2020, 1, 1), dt.date(2020, 5, 1), 4, 10.5), ("a", 2, dt.date(2020, 6, 1), dt.date(2020, 12, 1), 7, 9000.0),
                                       ("b", 1, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1, 7.0)]


def delivery(agency, at, month=1, line=1, thefts="1"):
    return f"{agency}{at}", line, agency, dt.date(2020, month, 1), at, "s", "1", "Kumo Swift", "2001", thefts


def test_a_burst_ends_when_a_delivery_comes_exactly_a_gap_later(spark):
    gap = dt.timedelta(days=7)
    times = [T0, T0 + gap - US, T0 + 2 * gap - US, T0 + 3 * gap - 2 * US]
    rows = [delivery("a", t, m) for m, t in enumerate(times, 1)]
    got = agencies.delivery_bursts(spark.createDataFrame(rows + rows[:1], REPORTS)).collect()
    assert sorted((r.burst_start, r.burst_end, r.deliveries, r.months) for r in got) == [(times[0], times[1], 2, 2), (times[2], times[3], 2, 2)]


def test_model_variety_is_close_to_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = storage.model_variety_by_period(spark, folder).toPandas()
    form = lambda s: s.str.replace(" ", " ").str.replace(" +", " ", regex=True).str.strip(" ").str.lower()
    rows = jobs.current_deliveries(spark, folder).select("state", "make_model", "report_month").toPandas().dropna()
    rows["state"], rows["model"], rows["month"] = form(rows["state"]), form(rows["make_model"]), rows["report_month"].map(lambda d: d.year * 12 + d.month)
    rows = rows[(rows.state != "") & (rows.model != "")].drop_duplicates(["state", "model", "month"])
    last, want = rows.month.max(), {}
    for state, own in rows.groupby("state"):
        for n in (1, 3, 12, 60):
            for end in range(own.month.min(), last + 1):
                if count := own.model[(own.month > end - n) & (own.month <= end)].nunique():
                    want[state, end, n] = count
    found = {(r.state_key, r.last_month.year * 12 + r.last_month.month, r.n): r.approx_models for r in got.itertuples()}
    assert found.keys() == want.keys()
    errors = np.array([abs(found[k] / want[k] - 1) for k in want])
    assert errors.max() < 0.1 and (errors < 0.05).mean() > 0.95
