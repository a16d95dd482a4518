"""Models trained on clean events: forecasting, clustering, anomaly detection and log templates."""
