"""Readers for landed inputs and stored tables, and writers for exports."""
