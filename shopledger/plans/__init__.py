"""Queries and jobs over a folder of exports."""
