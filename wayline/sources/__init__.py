"""Readers and writers for the daily file layouts and the table folders."""
