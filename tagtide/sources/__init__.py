"""Schemas, input tables, file formats, stored state and message topics."""
