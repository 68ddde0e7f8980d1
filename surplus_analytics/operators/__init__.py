"""Operators: functions from DataFrames (or the table bundle) to lazy DataFrames."""
