"""Readers and writers. Paths are always passed as arguments and may be any URI that Spark supports."""
