"""Spark-native cleaning and analytics for a wholesale sales mart.

The package turns raw sale-line uploads plus client and product sheets into an
analysis-ready star schema (clean fact, date dimension, quality report) and
answers dashboard questions (KPIs, trends, breakdowns, RFM and ABC classes) as
lazy DataFrame transformations.

Layout:
    functions/  Column -> Column expressions (text folding, date parsing, money, labels)
    operators/  DataFrame -> DataFrame building blocks (dedupe, joins, quantiles, ranking, ...)
    sources/    declared-schema readers and writers (tables, CSV, JSON feed, stores)
    plans/      composed jobs: the clean mart, dashboard reports, dimension upserts
    streaming/  Structured Streaming landing and monitoring jobs
"""

__version__ = "0.1.0"
