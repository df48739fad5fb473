"""Readers and writers: export text files, word lists, reports, tables."""
