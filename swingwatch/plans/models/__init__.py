"""Models trained on claims: forecasts, expected prices, peer groups and anomaly scores."""
