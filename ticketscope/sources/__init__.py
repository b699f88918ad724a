"""Readers, declared schemas, catalog helpers and file sinks for the desk tables."""
