"""Network quality analytics on Spark: ingestion, curation, metrics, models and search."""

# Part of every stored table's folder, so tables written by another release are not reused.
__version__ = "0.2.0"
