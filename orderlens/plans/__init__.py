"""Runnable jobs over a folder of tables, and report writers that resume."""
