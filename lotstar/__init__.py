"""A star-schema warehouse for production batch quality and sustainability, built on Spark."""

__version__ = "0.1.0"
