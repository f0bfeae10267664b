"""Revenue and tax by period, customer and medicine."""
