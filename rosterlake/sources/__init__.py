"""Readers and writers: datasets, message logs, JSON Lines files and partitioned directories."""
