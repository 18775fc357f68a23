"""End-to-end jobs that initialize, load and maintain a store."""
