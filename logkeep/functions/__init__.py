"""Column expressions for timestamps, file names and event types.

String arguments are column names or other SQL expressions.
"""
