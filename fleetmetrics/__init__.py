"""Vehicle-hire analytics on PySpark: from raw rental files to marts, reports and models."""

__version__ = "0.1.0"
