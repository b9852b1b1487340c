"""Lazy DataFrame operators over enrollment rows.

Every operator takes DataFrames and returns a DataFrame; none collects,
prints or changes session settings.  Modules also hold, as constants named
``<QUERY>_SQL``, an independent DuckDB statement of what the operator
computes over the tables ``enrollment_raw``, ``enrollment_store``,
``extract_files`` and ``extract_lines``; the test suite compares the two.
"""
