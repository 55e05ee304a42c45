"""Order and delivery analytics on PySpark: cleaning, KPIs, quality checks and alerts."""

__version__ = "0.1.0"
