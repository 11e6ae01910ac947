"""aeolus: regional weather and mobility analytics on Apache Spark.

Raw weather documents and daily mobility reports are loaded into bronze
tables, reshaped into typed silver tables, labelled by region into gold
tables, and summarised into chart-ready marts. Every step is a DataFrame
transformation, so Catalyst and AQE plan the work; data-quality rules run
as single-scan Spark aggregates.
"""

__version__ = "0.1.0"
