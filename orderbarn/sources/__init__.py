"""Readers and writers for feeds, the order store, scratch tables and the dashboard database."""
