"""Operators for preparing large text corpora: scoring, deduplication, mixing and encoding."""
