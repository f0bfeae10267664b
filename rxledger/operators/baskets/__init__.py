"""Market basket analysis.

A basket is the set of medicines, or of categories, in one sale. Quantities, duplicate lines and
sale headers are ignored.
"""
