"""Models trained on and applied to the history for imputation and anomaly detection."""
