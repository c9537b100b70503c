"""Keyed merge-on-read tables on Parquet, and the users table built on them."""
