"""Reusable DataFrame operators.

They take column names as arguments, so they suit any paged parent and
child dataset, not only events and characters.
"""
