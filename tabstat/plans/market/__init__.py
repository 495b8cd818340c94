"""Statistical reports on the city's low-rise housing market, built from the workbook table ``ph_listings``."""
