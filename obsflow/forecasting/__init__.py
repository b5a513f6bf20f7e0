"""Forecasting models that train on readings before a cutoff and predict from the cutoff onward."""
