"""Entry points for all reports and jobs, each taking a SparkSession and a folder of input tables.

The input folder is never modified. Jobs that modify tables or files run against an isolated copy in the
shared scratch folder and return the data written there.
"""
