"""Schemas and readers for staged tables and raw landing files."""
