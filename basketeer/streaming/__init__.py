"""Structured Streaming jobs: keep counts, baskets and itemsets current as data lands.

Progress lives in each query's checkpoint folder, so a restarted query picks
up after the last committed micro-batch. Results go through ``foreachBatch``
into tables written per batch id: replaying a batch after a failure rewrites
the same folder instead of adding rows twice.
"""
