"""chargeflow: EV-charging demand profiling, dynamic tariffs and tariff backtests on Spark.

The package is a set of DataFrame -> DataFrame operators:

* ``sources``   explicit schemas, readers and writers for the raw tables;
* ``functions`` Column expressions (time parsing, tariff formulas, clipping);
* ``operators`` batch operators: ingest, telemetry and session profiles, the
  hour-of-week slot base, profiling, splits, tariffs, advice handling,
  parameter feedback, the adaptive backtest, KPIs and the demand model;
* ``streaming`` Structured Streaming versions of ingest and tariffs;
* ``plans``     end-to-end jobs that take a folder of raw tables.
"""

__all__ = ["config"]
