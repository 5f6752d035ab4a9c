"""Apply user-entered inserts, updates and deletes to a dataset in bulk, enforcing its constraints.

Edits for all tables share one DataFrame, so the number of Spark stages does not grow with the
number of tables. Each operation returns an ``EditResult`` without modifying its input.
"""
