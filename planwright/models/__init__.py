"""Models trained on historical data for master data imputation and forecasting."""
