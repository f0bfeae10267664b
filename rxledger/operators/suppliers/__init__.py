"""Supplier delivery performance, pricing and sourcing risk."""
