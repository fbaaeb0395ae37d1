"""Batch jobs that connect sources and operators: ingest, refresh, publish and history."""
