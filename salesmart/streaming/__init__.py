"""Streaming jobs that update warehouse tables as data lands, instead of on a daily schedule.

Each job takes a warehouse and a streaming DataFrame and returns the started query. Checkpoints
are stored in the warehouse, and replaying a micro-batch after a failure is idempotent. No job sets
a watermark, because sales and files can arrive weeks late and must still be counted.
"""
