"""Column expressions: cleaning, date parsing, durations and per-record flags.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""
