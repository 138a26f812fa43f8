"""The service's transformations: functions that take DataFrames and return DataFrames or write warehouse tables."""
