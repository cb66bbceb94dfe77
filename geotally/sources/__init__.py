"""Readers and writers: map extracts, topic tables and streams, gazetteers, allow-lists, results."""
