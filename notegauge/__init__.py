"""Reading-time, tag and growth statistics for collections of Markdown notes, on Apache Spark."""

__version__ = "0.1.0"
