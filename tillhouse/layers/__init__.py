"""Warehouse layers: staging (raw text), bronze (history), silver (typed), gold (star schema)."""
