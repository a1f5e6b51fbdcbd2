"""Forecasting and machine learning models on the fact tables. No model is trained on data from its test period."""
