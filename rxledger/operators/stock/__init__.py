"""Book stock, always calculated as purchases minus sales, and stock expiry."""
