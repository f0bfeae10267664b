"""Demand, forecasts, reorder points and purchase orders."""
