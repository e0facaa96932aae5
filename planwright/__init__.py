"""Production planning on Spark: keep planning tables in sync with an ERP, and report on both."""

__version__ = "0.1.0"
