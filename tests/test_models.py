"""Forecasts against held-out months, and segments of distributors."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kobo.plans import forecast, segments, target_model
from kobo.sources.sheets import Sheets


def _months(count):
    return [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(count)]


def test_forecast_follows_level_and_season(spark):
    rows = [(r, "rice", m, size * (1 + 0.5 * math.sin(m.month))) for r, size in (("east", 100.0), ("west", 900.0)) for m in _months(48)]
    rows += [("east", "salt", m, 0.0) for m in _months(48)]
    monthly = spark.createDataFrame(rows, "region string, category string, month date, revenue double")
    found = {(r.region, r.category, r.month): r.forecast for r in forecast.forecasts(monthly).collect()}
    assert len(found) == 9 and {k[2] for k in found} == {dt.date(2025, m, 1) for m in (1, 2, 3)}
    for (region, category, month), value in found.items():
        size = {"east": 100, "west": 900}[region] * (category == "rice")
        assert value == pytest.approx(size * (1 + 0.5 * math.sin(month.month)), rel=0.15)


def test_earlier_forecasts_know_nothing_later(spark):
    def told(later):
        rows = [("east", "rice", m, 50.0 if i < 33 else later) for i, m in enumerate(_months(36))]
        monthly = spark.createDataFrame(rows, "region string, category string, month date, revenue double")
        return {r.month: r.forecast for r in forecast.backtest(monthly, 1).collect()}

    assert told(1e6) == told(0.0) and set(told(0.0)) == set(_months(36)[-3:])


def test_forecast_beats_the_year_before_on_held_out_months(spark, mid_dir):
    tried = forecast.backtest(forecast.monthly_revenue(Sheets(spark, mid_dir)))
    ours, repeated, n = tried.agg(F.sum(F.abs(F.col("forecast") - F.col("revenue"))),
                                  F.sum(F.abs(F.col("year_before") - F.col("revenue"))), F.count("*")).first()
    assert n > 500 and ours < 0.9 * repeated


def test_segments_separate_distributors_that_buy_differently(spark):
    rows = [(i, 5 + i % 3, 900 + i, 1e6 + i, {"rice": 1e6 + i}) for i in range(20)]
    rows += [(100 + i, 300 + i, 3, 50.0 + i, {"salt": 50.0 + i}) for i in range(20)]
    table = spark.createDataFrame(rows, "distributor_id long, recency_days long, n_lines long, revenue double, by_category map<string,double>")
    found = segments.segmented(table, ["rice", "salt"]).collect()
    assert {(r.distributor_id < 100, r.segment) for r in found} == {(True, 1), (False, 2)}
    assert min(r.silhouette for r in found) > 0.9
    assert segments.segmented(table.limit(0), ["rice"]).count() == 0
    assert [r.segment for r in segments.segmented(table.limit(1), ["rice"]).collect()] == [1]


def test_every_buyer_gets_a_lasting_segment(spark, small_dir):
    first = {r.distributor_id: r.segment for r in segments.distributor_segmentation(spark, small_dir).collect()}
    buyers = Sheets(spark, small_dir).current_sales(["distributor_id"], dated_only=False)
    assert set(first) <= {r[0] for r in buyers.select("distributor_id").distinct().collect()} and len(set(first.values())) > 1
    assert first == {r.distributor_id: r.segment for r in segments.distributor_segmentation(spark, small_dir).collect()}


def test_proposed_targets_beat_those_of_the_year_before(spark, mid_dir):
    rows = target_model.described(target_model.monthly_amounts(Sheets(spark, mid_dir)))
    tried = target_model.held_out(rows).where("last_year_target is not null")
    ours, repeated, n = tried.agg(F.sum(F.abs(F.col("proposed") - F.col("target"))),
                                  F.sum(F.abs(F.col("last_year_target") - F.col("target"))), F.count("*")).first()
    assert n > 80 and ours < repeated


def test_next_year_has_a_target_for_each_month(spark, small_dir):
    found = target_model.target_setting_model(spark, small_dir).collect()
    people = {r.salesperson_id for r in found}
    assert {(r.salesperson_id, r.month) for r in found} == {(p, dt.date(2025 + (m > 11), m % 12 + 1, 1)) for p in people for m in range(6, 18)}
    assert len(found) == 12 * len(people) and all(r.target > 0 for r in found)


def test_sales_are_read_once_for_all_models(spark, small_dir):
    found = target_model.target_setting_model(spark, small_dir)
    assert not [f for f in found.inputFiles() if "transactions" in f] and found.count() > 0
