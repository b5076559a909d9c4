"""Readers and writers: input folders, delivered files, CSV and the table store."""
