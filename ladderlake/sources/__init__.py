"""Readers and writers: stored tables, landed messages, Feather update files, sinks."""
