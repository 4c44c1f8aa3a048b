"""End-to-end jobs: extraction, processing and refresh runs."""
