"""Readers for raw tables and file formats."""
