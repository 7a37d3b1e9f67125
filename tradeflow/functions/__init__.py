"""Column expressions shared by the reports: times, prices and safe arithmetic.

Everything here is built from Spark's own functions, so it stays inside
whole-stage code generation and never calls back into Python.
"""
