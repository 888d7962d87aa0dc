"""Sinks for text files, persistent tables and broker topics."""
