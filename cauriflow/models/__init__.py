"""Prediction, imputation and scoring models trained on payment data."""
