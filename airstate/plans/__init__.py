"""Batch jobs that load, rebuild, validate and publish a store."""
