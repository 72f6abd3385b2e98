"""Analyses of the quarterly time series and the series catalog."""
