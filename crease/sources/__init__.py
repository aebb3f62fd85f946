"""Sources: delivered card files, CSV card scans and standings files."""
