import datetime as dt
import math

from epiframe.plans.transmission import reproduction_number_estimate, serial_interval_weights
from fixture import deaths_df


def test_weights_are_a_distribution():
    w = serial_interval_weights()
    assert len(w) == 14 and abs(sum(w) - 1) < 1e-12 and all(x > 0 for x in w)


def test_exponential_growth_gives_renewal_value(spark):
    # Made-up series growing 5% a day: the renewal estimate is 1 / sum_k w_k e^(-r k).
    r, start = 0.05, dt.date(2021, 1, 1)
    rows = [
        ("N", "Grow", start + dt.timedelta(days=t), 1.0, None, 100.0 * math.exp(r * t), "0", "0")
        for t in range(60)
    ]
    w = serial_interval_weights()
    expected = 1 / sum(wk * math.exp(-r * (k + 1)) for k, wk in enumerate(w))
    out = {x.date: x.reproduction_number for x in reproduction_number_estimate(deaths_df(spark, rows)).collect()}
    late = [v for d, v in out.items() if d >= start + dt.timedelta(days=30)]
    assert late and all(abs(v - expected) < 1e-9 for v in late)
    assert all(v is None for d, v in out.items() if d < start + dt.timedelta(days=20))


def test_no_day_is_copied_to_the_days_it_influences(spark):
    rows = [("N", "Grow", dt.date(2021, 1, 1) + dt.timedelta(days=t), 1.0, None, 5.0, "0", "0") for t in range(0, 60, 2)]
    found = reproduction_number_estimate(deaths_df(spark, rows))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan
    # every second day reported: the 7 days hold 4 reports, and the pressure is that of 5 cases every other day
    last = max(found.collect(), key=lambda r: r.date)
    w = serial_interval_weights()
    reports = {r[2] for r in rows}
    pressure = sum(5 * wk for s in range(7) for k, wk in enumerate(w, 1) if last.date - dt.timedelta(days=s + k) in reports)
    assert last.incidence_7d == 20 and abs(last.pressure_7d - pressure) < 1e-9
