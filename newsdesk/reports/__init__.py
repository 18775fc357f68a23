"""Read-only reports on the stored headlines and the polling that ingests them."""
