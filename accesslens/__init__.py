"""Spark jobs that compute usage statistics from web and FTP access logs."""

__version__ = "0.1.0"
