"""Advertising revenue reporting on Apache Spark: uplift against control arms, market newsletters,
landing-area quality views and streaming ingestion, as PySpark DataFrame jobs."""
