"""Batch jobs and the catalog of named queries."""
