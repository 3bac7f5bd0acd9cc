import datetime as dt
import math

from epiframe.plans.waves import epidemic_wave_fit
from fixture import deaths_df


def test_single_gaussian_wave_recovers_its_peak(spark):
    # Made-up wave: log(1 + cases) is an exact downward parabola peaking on day 40.
    start = dt.date(2021, 3, 1)
    rows = []
    for t in range(81):
        cases = math.expm1(8.0 - 0.002 * (t - 40) ** 2)
        rows.append(("N", "Wave", start + dt.timedelta(days=t), 1.0, None, cases, "0", "0"))
    out = epidemic_wave_fit(deaths_df(spark, rows)).collect()
    assert len(out) == 1
    w = out[0]
    assert w.peak_date == start + dt.timedelta(days=40)
    assert abs((w.fitted_peak_date - start).days - 40) <= 1
    assert w.curvature < 0 and w.fitted_peak_cases > 0


def test_waves_are_numbered_from_one(spark):
    # Made-up series: one begins at a peak, one at a trough; both have two waves.
    start, rows = dt.date(2021, 3, 1), []
    for name, shift in (("Peak", 0.0), ("Trough", math.pi)):
        for t in range(120):
            rows.append(("N", name, start + dt.timedelta(days=t), 1.0, None, 500 + 400 * math.cos(t / 60 * 2 * math.pi + shift), "0", "0"))
    numbers = {}
    for r in epidemic_wave_fit(deaths_df(spark, rows)).collect():
        numbers.setdefault(r.location, []).append(r.wave)
    assert set(numbers) == {"Peak", "Trough"}
    for found in numbers.values():
        assert sorted(found) == list(range(1, len(found) + 1)) and len(found) >= 2
