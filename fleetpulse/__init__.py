"""fleetpulse: monitoring of vehicle-telemetry pipelines on Apache Spark.

The library answers two operational questions over a message bus and a
three-layer warehouse (raw ``ods``, detail ``dwd`` and battery ``alarm``):

* how many distinct vehicles each manufacturer reports per time window, and
* how far each warehouse layer lags behind the clock,

plus a family of data-quality, reconciliation and activity analyses built on
the same decoded data. Every job is a DataFrame plan: batch jobs read Parquet
tables, streaming jobs use Structured Streaming, and results are written to a
monitoring table that both monitors share.
"""

__version__ = "0.1.0"
