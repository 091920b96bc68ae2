"""Readers of stored tables, uploaded file lines and posted JSON bodies."""
