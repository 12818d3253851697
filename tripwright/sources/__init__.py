"""Readers and writers: table folders, delimited and JSON files, databases and paged feeds."""
