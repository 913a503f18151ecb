"""logtide: web access-log analytics on PySpark.

Batch and streaming jobs that turn collector syslog lines into a typed raw
event table, validate events against a data contract, deduplicate, enrich and
route them, build per-address window features, score requests for bots,
latency and anomalies, and monitor the resulting data sets with quality
expectations, drift checks and SLO budgets.
"""

__version__ = "0.1.0"
