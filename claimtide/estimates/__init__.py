"""Approximate metrics from sketches and samples, for queries that don't need exact results."""
