"""Readers: files, lake tables, databases, topics and object stores."""
