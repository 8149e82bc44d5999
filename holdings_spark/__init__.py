"""Cleaning, consolidation, reporting and segmentation of client holdings on Apache Spark."""

__version__ = "0.2.0"
