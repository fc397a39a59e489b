"""Per-account features, retention labels and churn models from app event logs, on Spark."""
