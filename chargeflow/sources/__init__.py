"""Explicit schemas, readers and writers for the raw and derived tables."""

from chargeflow.sources.partitions import read_catalog, read_partitions, replace_partitions
from chargeflow.sources.readers import (
    read_advice_replies,
    read_charge_sessions,
    read_charge_sites,
    read_table,
    read_tariff_runs,
    read_tick_clock,
    read_zone_info,
    read_zone_readings,
    table_path,
)
from chargeflow.sources.sinks import latest_version, write_table

__all__ = [
    "latest_version",
    "read_advice_replies",
    "read_catalog",
    "read_charge_sessions",
    "read_charge_sites",
    "read_partitions",
    "read_table",
    "read_tariff_runs",
    "read_tick_clock",
    "read_zone_info",
    "read_zone_readings",
    "replace_partitions",
    "table_path",
    "write_table",
]
