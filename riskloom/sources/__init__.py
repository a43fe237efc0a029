"""Readers and writers for tables, CSV deliveries, image folders and model bundles."""
