"""Readers for tables, text files and sockets, plus shared storage utilities."""
