"""Readers and writers: archive lines and files, delimited lists, stored tables."""
