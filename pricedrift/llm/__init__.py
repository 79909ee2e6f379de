"""Operators for preparing text corpora: filtering, tagging, deduplication and tokenisation.

Each module holds one operator; ``jobs`` applies them to the stored tables.
"""
