"""eventide: event-time analytics on Spark.

Batch and streaming DataFrame jobs over shop activity logs (views, carts,
purchases, ad clicks, logins, orders, payment receipts) and over ship
position reports (track filling, speed gating, per-vessel export).

Layout:
  sources/    readers that turn raw tables or text lines into typed frames
  functions/  column expressions (strict parsing, time buckets, geodesy, text)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole batch jobs, each a function of (spark, tables_dir)
  streaming/  Structured Streaming versions of the live jobs
  sinks/      writers: replace-by-partition tables, per-vessel files, topics
"""

__all__ = ["session"]
