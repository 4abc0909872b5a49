"""Report ingestion and date coverage tracking."""
