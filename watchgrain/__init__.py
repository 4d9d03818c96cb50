"""Viewing and search analytics for a television service, written for Spark.

``functions``   column expressions and domain constants (categories, genres, labels)
``sources``     readers and writers with explicit schemas
``operators``   DataFrame-to-DataFrame analytics
``learning``    models trained with MLlib or with plain aggregations
``jobs``        batch and incremental jobs that read inputs and publish outputs
``streaming``   Structured Streaming jobs
``plans``       predefined queries over a directory of tables
"""

__version__ = "0.2.0"
