"""Models trained on historical orders: risks, lead times, volumes, segments and anomalies."""
