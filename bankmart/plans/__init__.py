"""Table builders and reports: functions from DataFrames to lazy DataFrames."""
