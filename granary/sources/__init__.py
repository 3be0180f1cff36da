"""Readers and writers: declared table schemas, text and CSV files, compressed files and
ZIP archives held as bytes or on disk."""
