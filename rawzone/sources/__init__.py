"""Readers for landed files: CSV, JSON Lines, binary listings and workbooks."""
