"""Readers for the gridqc tables and the file tree they come from."""
