"""Built-in jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The matching ``*_sql`` module defines a job's expected result in SQL.

Conventions shared by all jobs:

* A *missing value* is a null, a NaN or infinite number, an empty string, or the string ``NaN`` with
  or without quotes. Other strings are used as is, preserving case and whitespace.
* A reading's *event time* (``time``) is the start of the hour in which it was measured. It is null
  if the date is missing or the hour is out of range.
* Jobs that deduplicate by wearer and hour keep the latest reading by arrival order, or the latest
  document by write order.
"""
