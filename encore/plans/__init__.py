"""Runnable jobs.  Each takes a SparkSession and the folder holding the source tables.

Jobs read the tables they need with declared schemas, compose operators, and return a lazy
DataFrame; jobs that must stage, land or publish data do so before returning.
"""
