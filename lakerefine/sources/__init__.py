"""Readers and writers for the order tables and their reports."""
