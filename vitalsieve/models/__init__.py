"""Imputation, scoring and forecasting models trained on the readings.

Spark aggregates the rows into fixed-size statistics; only those are collected to fit the models.
"""
