"""Readers of the seller exports."""
