"""Bulk validation, loading and repair of a warehouse."""
