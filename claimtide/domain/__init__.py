"""Shared domain logic for the exchange: current master data, code lists and per-request totals."""
