"""Profit at batch cost, fallback costs and discount impact analysis."""
