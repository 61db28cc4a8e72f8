"""Site traffic made up for these tests."""

import datetime as dt
import statistics

from searchlake.operators.quality import broken_rules, checked_facts, failing_facts, good_facts
from searchlake.operators.traffic import click_forecast, traffic_alerts, url_section_report
from searchlake.schemas import FACTS

START = dt.date(2025, 1, 6)


def fact(day, clicks, site=1, url="https://a.test/x/y", query="q", impressions=1000, position=1.0, lag=3):
    date = None if day is None else START + dt.timedelta(day)
    loaded = dt.datetime.combine(date or START, dt.time(9)) + dt.timedelta(lag)
    return site, date, url, query, impressions, clicks, position, loaded


def test_alerts_follow_their_definition(spark):
    clicks = [10, 12, 9, 11, 10, 40, 11, 10, 2, 11, 10, 10, 10, 10, 10, 11]
    days = [d for d in range(20) if d not in (3, 4, 5, 12)]  # dates without rows don't count
    alerts = traffic_alerts(spark.createDataFrame([fact(d, c) for d, c in zip(days, clicks)], FACTS), history=4, factor=3)
    want = []
    for i in range(4, len(clicks)):
        past = clicks[i - 4:i]
        usual = statistics.median(past)
        spread = statistics.median(abs(v - usual) for v in past)
        if abs(clicks[i] - usual) > 3 * spread:
            want.append((START + dt.timedelta(days[i]), "clicks", clicks[i], usual, spread, "up" if clicks[i] > usual else "down"))
    assert want and sorted(tuple(r)[1:] for r in alerts.collect()) == want


def test_forecast_repeats_weeks_and_knows_no_later_date(spark):
    week = [50, 40, 40, 40, 30, 5, 0]
    rows = [fact(d, week[d % 7]) for d in range(70)] + [fact(d, 7, site=2) for d in range(66, 70)]
    last = START + dt.timedelta(55)
    got = {(r.site_id, r.data_date): (r.forecast, r.clicks) for r in click_forecast(spark.createDataFrame(rows, FACTS), last, 28).collect()}
    assert got == {(1, last + dt.timedelta(n)): (week[(55 + n) % 7], week[(55 + n) % 7] if 55 + n < 70 else None) for n in range(1, 29)}
    changed = [fact(d, 900) if d > 55 else r for d, r in enumerate(rows[:70])]
    again = click_forecast(spark.createDataFrame(changed, FACTS), last, 28).collect()
    assert {(r.site_id, r.data_date): r.forecast for r in again} == {k: v[0] for k, v in got.items()}


def test_sections(spark):
    rows = [fact(0, 1), fact(1, 2, url="https://a.test/x/"), fact(2, 4, url="https://a.test", query="other"), fact(3, 8, url="no scheme/")]
    got = {r.section: (r.depth, r.urls, r.queries, r.clicks) for r in url_section_report(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {"https://a.test/": (0, 3, 2, 7), "https://a.test/x/": (1, 2, 1, 3)}


def test_good_rows_pass_their_own_check(spark):
    good = [fact(0, 1), fact(1, 2)]
    bad = [fact(0, 1), fact(0, 2000), fact(0, 3, position=0.5), fact(0, 4, url="https://a.test/?x"), fact(0, 5, lag=1), fact(None, 6)]
    checked = checked_facts(spark.createDataFrame(good + bad, FACTS))
    assert {(r.data_date, r.rule): (r.failing_rows, r.total_rows) for r in broken_rules(checked).collect()} == {
        (START, "stored_again"): (1, 6), (START, "impossible_count"): (1, 6), (START, "impossible_position"): (1, 6),
        (START, "raw_url"): (1, 6), (START, "too_early"): (1, 6), (None, "missing"): (1, 1)}
    assert sorted(map(tuple, good_facts(checked).collect())) == good
    assert sorted(map(repr, (tuple(r)[:-1] for r in failing_facts(checked).collect()))) == sorted(map(repr, bad))
    assert broken_rules(checked_facts(good_facts(checked))).count() == 0


def test_forecasts_and_sections_are_made_from_one_reading_of_the_facts(spark, tmp_path):
    path = str(tmp_path / "facts")
    spark.createDataFrame([fact(d, d) for d in range(60)], FACTS).write.parquet(path)
    facts = spark.read.schema(FACTS).parquet(path)
    for report in (click_forecast(facts, START + dt.timedelta(50), 7), url_section_report(facts)):
        assert report.count() and not any(path in file for file in report.inputFiles())
