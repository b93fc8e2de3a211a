"""Paid-media and lead-funnel analytics on Spark DataFrames.

Modules:
    sources    typed table scans, spreadsheet/JSON ingestion and guarded sinks
    functions  column expressions: rule cascades, rounding, ratios, dates
    operators  DataFrame-in, DataFrame-out transforms (dedupe, funnels, alerts, ...)
    plans      end-to-end reports and scheduled jobs over a folder of tables
    streaming  incremental Structured Streaming refreshes
"""

__version__ = "0.1.0"
