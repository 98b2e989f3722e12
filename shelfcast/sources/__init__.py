"""Readers, column checks and writers for the retail tables."""
