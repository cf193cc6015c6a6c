"""Raw source schemas and the ingestion job for landing files."""
