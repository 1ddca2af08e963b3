"""Readers and writers for files, databases and named views."""
