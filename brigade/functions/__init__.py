"""Column expressions shared by batch and streaming jobs.

All of them are built from built-in Spark SQL functions, so they stay inside
whole-stage code generation and never call back into Python.
"""
