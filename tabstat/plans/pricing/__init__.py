"""Property listing ingestion and price prediction."""
