"""Warehouse models and the batch jobs that load them."""
