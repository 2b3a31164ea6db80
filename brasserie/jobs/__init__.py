"""Runnable jobs: each reads the landed inputs of one data folder and returns a DataFrame.

Every job takes `(spark, data_dir)` plus keyword parameters with documented defaults.
"""
