"""Readers for the label database and for each file type in the file store."""
