"""Rules for sensor readings: valid ranges, anomaly flags, severity and water demand."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, greatest, sqrt, when

from tilth.functions.numeric import round_half_even

# Instrument measurement ranges. Out-of-range values are clamped to these limits at ingestion.
INSTRUMENT_RANGES = {
    "soil_moisture_pct": (10.0, 45.0),
    "temperature_c": (15.0, 35.0),
    "humidity_pct": (40.0, 90.0),
    "soil_ph": (5.5, 7.5),
    "ndvi_index": (0.30, 0.90),
}

# Normal growing conditions. A value strictly outside its range is an anomaly.
NORMAL_RANGES = {
    "soil_moisture_pct": (12.0, 43.0),
    "temperature_c": (16.0, 33.0),
    "humidity_pct": (42.0, 88.0),
}

# Anomaly flag column for each monitored measure.
FLAG_COLUMNS = {
    "soil_moisture_pct": "anomaly_moisture",
    "temperature_c": "anomaly_temp",
    "humidity_pct": "anomaly_humidity",
}
MONITORED_MEASURES = tuple(FLAG_COLUMNS)

# Ordered from most to least severe.
SEVERITY_LEVELS = ("Critical", "Warning", "Normal")


def anomaly_flags(
    ranges: Mapping[str, tuple[float, float]] = NORMAL_RANGES,
) -> dict[str, Column]:
    """Return a 0/1 flag per monitored measure, plus ``anomaly_flag`` (1 if any is set). Nulls are never flagged."""
    flags = {
        flag: when(~col(measure).between(*ranges[measure]), 1)
        .otherwise(0)
        .cast("bigint")
        for measure, flag in FLAG_COLUMNS.items()
    }
    return {**flags, "anomaly_flag": greatest(*flags.values())}


@dataclass(frozen=True)
class Severity:
    """Moisture and temperature thresholds for classifying a reading's severity, independent of anomaly flags."""

    critical_moisture: float
    critical_temp: float
    warning_moisture: float
    warning_temp: float

    @property
    def sql(self) -> str:
        """The severity expression as a SQL string, required for persistent views."""
        return (
            f"CASE WHEN {_dry_or_hot_predicate(self.critical_moisture, self.critical_temp)} THEN 'Critical' "
            f"WHEN {_dry_or_hot_predicate(self.warning_moisture, self.warning_temp)} THEN 'Warning' "
            "ELSE 'Normal' END"
        )

    def grade(self) -> Column:
        return expr(self.sql)

    def is_critical(self) -> Column:
        return expr(_dry_or_hot_predicate(self.critical_moisture, self.critical_temp))


def _dry_or_hot_predicate(min_moisture: float, max_temp: float) -> str:
    return f"soil_moisture_pct < {min_moisture} OR temperature_c > {max_temp}"


# The anomaly log uses more sensitive critical thresholds than the dashboard.
LOG_SEVERITY = Severity(
    critical_moisture=14, critical_temp=32, warning_moisture=18, warning_temp=30
)
DASHBOARD_SEVERITY = Severity(
    critical_moisture=12, critical_temp=33, warning_moisture=18, warning_temp=30
)


def et0_index(temperature: Column, sunlight_hours: Column) -> Column:
    """Compute the evapotranspiration index to three decimals; null for null input or negative sunlight.

    The index uses the Hargreaves equation's constants but has no radiation term, so it is a relative
    measure for comparing days and farms, not a depth of water.
    """
    valid_sunlight = when(sunlight_hours >= 0, sunlight_hours)
    return round_half_even(
        0.0023 * (temperature + 17.8) * sqrt(valid_sunlight) * 0.408, 3
    )


def days_check(sowing_date: Column, harvest_date: Column, total_days: Column) -> Column:
    """Return 1 if the reported season length matches the dates, or 0 if it differs or any input is null."""
    return (
        when(datediff(harvest_date, sowing_date) == total_days, 1)
        .otherwise(0)
        .cast("bigint")
    )
