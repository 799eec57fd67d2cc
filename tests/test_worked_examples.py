"""Test views and analyses on small inputs against hand-calculated results."""

from datetime import date

import pytest

from tests.helpers import assert_same_rows, at, collect_sorted_rows, write_dataset
from tilth.queries import analyses, dashboard, upkeep, views

SOUTH = "Côte d'Or, Lower"
MAY_1 = date(2025, 5, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *columns, **tables: collect_sorted_rows(
        query(spark, write_dataset(tmp_path, **tables)), *columns
    )


def reading(
    farm_id: str | None, time: str = "2025-05-01T10:00", region: int = 1, **values
) -> dict:
    return dict(
        farm_id=farm_id,
        sensor_id=f"S{farm_id}",
        reading_ts=at(time),
        region_id=region,
        **values,
    )


def slot(start_time: str, issued_at: str = "2025-04-30", **values) -> dict:
    return dict(
        region_id=1, fetch_ts=at(start_time), ingested_at=at(issued_at), **values
    )


def test_zone_summary_counts_readings_once_per_harvest(run):
    readings = [
        reading("A", soil_moisture_pct=10.0),
        reading("B", soil_moisture_pct=40.0),
        reading(None),
    ]
    readings += [
        reading("B", soil_moisture_pct=30.0),
        reading("C", region=99, soil_moisture_pct=11.0),
    ]
    harvests = [
        dict(farm_id=farm, yield_kg_per_ha=kg)
        for farm, kg in (("A", 1000.0), ("A", 2000.0), ("B", 4000.0))
    ]
    columns = (
        "region_name",
        "active_farms",
        "avg_moisture",
        "anomaly_count",
        "avg_yield",
    )
    actual = run(
        views.vw_zone_summary, *columns, sensor_readings=readings, harvests=harvests
    )
    assert actual == [
        ("North", 2, (10 + 10 + 40 + 30) / 4, 2, (1000 + 2000 + 4000 + 4000) / 4)
    ]


def test_latest_readings_keeps_ties_and_drops_farm_with_unknown_latest_region(run):
    readings = [
        reading("tied", "2025-05-01", reading_id=1),
        reading("tied", "2025-05-02", reading_id=2),
        reading("tied", "2025-05-02", region=2, reading_id=3),
        reading("moved", "2025-05-01", reading_id=4),
        reading("moved", "2025-05-02", region=0, reading_id=5),
        reading("twice", reading_id=6),
        reading("unregistered", reading_id=7),
    ]
    farms = [dict(farm_id=farm) for farm in ("tied", "moved", "twice", "twice")]
    actual = run(
        views.vw_latest_readings,
        "reading_id",
        "rg_region_name",
        sensor_readings=readings,
        farm_registry=farms,
    )
    assert actual == [(2, "North"), (3, SOUTH), (6, "North"), (6, "North")]


def test_yield_analysis_joins_profiles_on_crop_and_region(run):
    keys = [("A", 1), ("A", 2), ("A", 99), ("unregistered", 1)]
    tables = dict(
        harvests=[
            dict(yield_id=i, farm_id=f, region_id=r, crop_type="Rice")
            for i, (f, r) in enumerate(keys)
        ],
        farm_registry=[dict(farm_id="A", irrigation_type="Drip")],
        crop_samples=[
            dict(crop_label="rice", region_name="North", n=n, soil_ph=ph)
            for n, ph in ((10, 6), (15, 7))
        ],
    )
    actual = run(
        views.vw_yield_analysis,
        "yield_id",
        "irrigation_type",
        "ideal_n",
        "ideal_ph_max",
        **tables,
    )
    assert actual == [(0, "Drip", 12.5, 7.0), (1, "Drip", None, None)]


def test_sensor_weather_joins_all_slots_on_region_and_utc_date(run):
    readings = [
        reading("A", "2025-05-01T23:59", temperature_c=20.0),
        reading("A", region=2, temperature_c=21.0),
    ]
    times = ("2025-05-01T00:00", "2025-05-01T21:00", "2025-05-02T00:00")
    slots = [slot(time, temperature_c=float(i)) for i, time in enumerate(times)]
    actual = run(
        views.vw_sensor_weather,
        "sensor_temp",
        "api_temp",
        sensor_readings=readings,
        weather_slots=slots,
    )
    assert actual == [(20.0, 0.0), (20.0, 1.0), (21.0, None)]


def test_iqr_fences_converge_after_two_iterations(run):
    # The quartiles are 2.25 and 16, which removes 100; then 2 and 4, which removes 20; then 1.75 and 3.25.
    feed = [
        dict(region_name="North", temperature_c=value)
        for value in (1.0, 2.0, 3.0, 4.0, 20.0, 100.0)
    ]
    assert run(analyses.settled_iqr_fences, sensor_feed=feed) == [
        ("North", "temperature_c", 2, 4, 2, -0.5, 5.5)
    ]


def test_forecast_bias_uses_latest_forecast_as_of_reading_time(run):
    readings = [
        reading("A", f"2025-05-01T{time}", temperature_c=20.0)
        for time in ("09:30", "11:00", "12:00")
    ]
    slots = [slot("2025-05-01T09:00", temperature_c=18.0)]
    slots += [slot("2025-05-01T09:00", "2025-05-01T10:00", temperature_c=26.0)]
    actual = run(
        analyses.sensor_forecast_bias, sensor_readings=readings, weather_slots=slots
    )
    assert actual == [("SA", 2, 20.0, 22.0, (2 + 6) / 2)]


def test_daily_temperature_difference_averages_all_pairs(run):
    readings = [reading("A", temperature_c=value) for value in (20.0, 24.0, None)]
    slots = [
        slot("2025-05-01T03:00", temperature_c=value, humidity_pct=50.0)
        for value in (21.0, 27.0)
    ]
    actual = run(
        analyses.sensor_weather_daily, sensor_readings=readings, weather_slots=slots
    )
    assert actual == [
        ("North", MAY_1, 3, 2, 22.0, 24.0, None, 50.0, (1 + 7 + 3 + 3) / 4)
    ]


def test_forecast_error_groups_by_lead_days_and_ignores_non_numeric_values(run):
    def make_response(fetched_at: str, temperature: str) -> dict:
        # Synthetic weather API response.
        payload = f'{{"list": [{{"dt_txt": "2025-05-01 10:00:00", "main": {{"temp": {temperature}}}}}]}}'
        return dict(region_id=1, fetched_at=at(fetched_at), forecast_json=payload)

    responses = [
        make_response("2025-04-30T10:01", "21"),
        make_response("2025-05-01T10:00", "13"),
        make_response("2025-04-30T10:00", "24"),
    ]
    responses += [
        make_response("2025-05-01T10:01", "0"),
        make_response("2025-05-01", '"30"'),
        make_response("2025-05-01", "true"),
    ]
    readings = [
        reading("A", temperature_c=19.0),
        reading("B", "2025-05-01T10:59", temperature_c=21.0),
    ]
    actual = run(
        analyses.forecast_error_by_lead,
        sensor_readings=readings,
        weather_replies=responses,
    )
    assert actual == [("North", 0, 2, 4.0, 5.0), ("North", 1, 1, 4.0, 4.0)]


def test_dry_soil_needs_irrigation_unless_latest_forecast_has_rain(run):
    values = dict(soil_moisture_pct=17.0, temperature_c=22.2, sunlight_hours=4.0)
    readings = [reading("A", **values), reading("A", "2025-05-02", **values)]
    slots = [
        slot("2025-05-01", "2025-04-29", rainfall_mm=9.0),
        slot("2025-05-01", rainfall_mm=0.0),
    ]
    slots += [
        slot("2025-05-02", rainfall_mm=1.0),
        slot("2025-05-02T03:00", rainfall_mm=2.0),
    ]
    actual = run(
        analyses.irrigation_demand_daily, sensor_readings=readings, weather_slots=slots
    )
    expected = [
        ("A", 1, MAY_1, 0.075, 17.0, 0.0, True),
        ("A", 1, date(2025, 5, 2), 0.075, 17.0, 3.0, False),
    ]
    assert_same_rows(actual, expected)


def test_season_conditions_counts_readings_once_from_sowing_through_harvest(run):
    moisture_by_day = {"04-30": 40.0, "05-01": 10.0, "05-03": 30.0, "05-04": 40.0}
    readings = [
        reading("A", f"2025-{day}T23:00", soil_moisture_pct=value)
        for day, value in moisture_by_day.items()
    ]
    seasons = [
        (MAY_1, date(2025, 5, 3), 1000.0),
        (MAY_1, date(2025, 5, 3), 3000.0),
        (date(2025, 5, 3), MAY_1, 5.0),
    ]
    harvests = [
        dict(farm_id="A", sowing_date=start, harvest_date=end, yield_kg_per_ha=kg)
        for start, end, kg in seasons
    ]
    columns = ("avg_yield", "readings", "anomaly_count", "avg_moisture")
    actual = run(
        analyses.season_conditions,
        *columns,
        sensor_readings=readings,
        harvests=harvests,
    )
    assert actual == [(5.0, 0, 0, None), (2000.0, 2, 1, 20.0)]


def test_season_history_weights_farms_equally_and_groups_by_iso_week(run):
    archive = [
        reading(farm, "2022-01-01", soil_moisture_pct=value)
        for farm, value in zip("AAB", (10, 20, 35))
    ]
    current = [reading("A", "2024-12-25", soil_moisture_pct=30.0)]
    columns = (
        "iso_year",
        "iso_week",
        "farms",
        "avg_moisture",
        "earlier_years",
        "usual_moisture",
    )
    actual = run(
        upkeep.build_season_history,
        *columns,
        past_readings=archive,
        sensor_readings=current,
    )
    assert actual == [(2021, 52, 2, 25.0, 0, None), (2024, 52, 1, 30.0, 1, 25.0)]


def test_period_report_includes_start_and_uses_latest_readings_per_period(run):
    moisture_by_time = {
        "06-22T11:59": 11.0,
        "06-22T12:00": 20.0,
        "06-29T11:59": 44.0,
        "06-29T12:00": 30.0,
    }
    readings = [
        reading("A", f"2025-{time}", soil_moisture_pct=value)
        for time, value in moisture_by_time.items()
    ]
    columns = ("readings", "period", "alerts", "critical_alerts", "latest_moisture")
    actual = run(
        dashboard.dashboard_period_report,
        *columns,
        sensor_readings=readings,
        farm_registry=[dict(farm_id="A")],
    )
    assert len(actual) == 6 and actual[4:] == [
        (1, "previous", 1, 1, 11.0),
        (2, "chosen", 1, 0, 44.0),
    ]
