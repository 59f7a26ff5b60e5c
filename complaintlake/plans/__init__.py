"""Composed plans: the batch job, dashboard reports and feed ingestion."""
