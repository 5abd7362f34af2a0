"""End-to-end jobs over the retail tables.

Each public function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that must leave a
written table behind also take ``out`` and ``mode``; without ``out`` they
write below the session's checkpoint directory and return what they wrote,
read back.
"""
