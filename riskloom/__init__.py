"""Spark jobs that prepare, train, score, audit and explain risk models built on images and clinical data."""

__version__ = "0.1.0"
