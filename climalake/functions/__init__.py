"""Column expressions shared by the operators.

Everything here maps Columns to Columns with built-in Spark functions, so the
expressions stay inside whole-stage code generation.
"""
