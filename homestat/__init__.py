"""Residential property-market analytics on Apache Spark.

The package turns monthly feed exports of closed sales and new listings into
analysis-ready tables: it reads the stored feed pages and monthly exports,
attaches mortgage rates, removes records that fail quality checks, derives
price and timing metrics, screens outliers and adds spatial features.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and triggers no
Spark action unless it is a sink, so operators chain with
``DataFrame.transform`` into one Catalyst plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schema"]
