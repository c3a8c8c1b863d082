"""Composite jobs that read stored tables and chain the operators end to end."""
