"""Ingestion of drop files and staged files into the warehouse."""
