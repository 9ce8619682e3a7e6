"""Structured Streaming versions of the live jobs.

Every query keeps its progress and state in a checkpoint folder, so a stop
and restart neither loses nor repeats input. Windowed counts run in append
mode: a window is emitted once, when the watermark (largest event time seen
minus the allowed delay) reaches its end. Operations Spark does not run on
streams, such as ranking with row_number, run per micro-batch in
`foreachBatch` on windows that are already final.
"""
