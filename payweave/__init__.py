"""Workforce and payroll analytics on Spark: effective-dated HR and payroll feeds as DataFrame jobs."""

__version__ = "0.1.0"
