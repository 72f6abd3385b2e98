"""Modelling jobs for the time series: trends, forecasts, similarity and revision risk."""
