"""The analyses: functions from DataFrames to a lazy DataFrame, triggering no action."""
