"""The shop's reports and jobs, as functions from DataFrames to a DataFrame."""
