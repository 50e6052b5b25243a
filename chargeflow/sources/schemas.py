"""Fixed schemas of the raw tables, so no reader infers types from data."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


CHARGE_SESSIONS = _schema(
    ("session_id", StringType()),
    ("site_id", StringType()),
    ("station_id", StringType()),
    ("connection_time", StringType()),
    ("disconnect_time", StringType()),
    ("kwh_delivered", DoubleType()),
)

ZONE_READINGS = _schema(
    ("site_id", StringType()),
    ("zone_id", LongType()),
    ("tick", IntegerType()),
    ("occupancy", DoubleType()),
    ("volume", DoubleType()),
    ("received_at", TimestampType()),
)

TICK_CLOCK = _schema(
    ("tick", IntegerType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("hour", IntegerType()),
    ("minute", IntegerType()),
    ("second", IntegerType()),
)

ZONE_INFO = _schema(
    ("zone_id", LongType()),
    ("site_id", StringType()),
    ("charger_count", IntegerType()),
    ("fast_count", IntegerType()),
    ("slow_count", IntegerType()),
    ("area_km2", DoubleType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("is_cbd", IntegerType()),
    ("dynamic_pricing", IntegerType()),
)

CHARGE_SITES = _schema(
    ("site_id", StringType()),
    ("site_name", StringType()),
    ("time_zone", StringType()),
    ("currency", StringType()),
)

TARIFF_RUNS = _schema(
    ("run_id", LongType()),
    ("site_id", StringType()),
    ("created_at", TimestampType()),
    ("base_price", DoubleType()),
    ("price_floor", DoubleType()),
    ("price_cap", DoubleType()),
    ("low_threshold", DoubleType()),
    ("high_threshold", DoubleType()),
    ("epsilon", DoubleType()),
    ("alpha", DoubleType()),
    ("beta", DoubleType()),
    ("learning_rate", DoubleType()),
    ("lr_decay", DoubleType()),
    ("train_ratio", DoubleType()),
    ("split_seed", LongType()),
    ("advice_enabled", BooleanType()),
)

ADVICE_REPLIES = _schema(
    ("reply_id", LongType()),
    ("run_id", LongType()),
    ("step", IntegerType()),
    ("kind", StringType()),
    ("reply", StringType()),
    ("received_at", TimestampType()),
)

# Current readings: one row per zone and tick with clock time and zone attributes.
CURRENT_READINGS = _schema(
    ("site_id", StringType()),
    ("zone_id", LongType()),
    ("tick", IntegerType()),
    ("ts", TimestampType()),
    ("occupancy", DoubleType()),
    ("volume", DoubleType()),
    ("received_at", TimestampType()),
    ("charger_count", IntegerType()),
    ("fast_count", IntegerType()),
    ("area_km2", DoubleType()),
    ("is_cbd", IntegerType()),
    ("dynamic_pricing", IntegerType()),
    ("hour_of_day", IntegerType()),
    ("day_of_week", IntegerType()),
    ("is_weekend", IntegerType()),
)

# Cleaned sessions.
SESSIONS = _schema(
    ("session_id", StringType()),
    ("site_id", StringType()),
    ("station_id", StringType()),
    ("connect_ts", TimestampType()),
    ("disconnect_ts", TimestampType()),
    ("kwh", DoubleType()),
    ("hour_of_day", IntegerType()),
    ("day_of_week", IntegerType()),
    ("is_weekend", IntegerType()),
)
