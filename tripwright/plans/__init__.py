"""Warehouse models, analytical reports, loading jobs, feeds and retrieval built from the operators."""
