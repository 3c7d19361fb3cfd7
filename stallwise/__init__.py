"""Marketplace analytics on Spark: load exports, build a tested warehouse, benchmark merchants, forecast sales."""

__version__ = "0.1.0"
