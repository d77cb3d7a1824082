"""tidemark: market time-series analytics on Spark.

Turns stored crypto and equity price feeds into daily tables and computes
all-time-high drawdowns, calendar-aligned comparisons, return correlations,
stablecoin supply metrics and rule-based anomaly reports, each as DataFrame
operators that handle every asset in one Spark plan.
"""

__version__ = "0.1.0"
