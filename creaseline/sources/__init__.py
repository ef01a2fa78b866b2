"""Readers and writers for match logs, player tables and tuple-text files."""
