"""Operators that turn a crawled text corpus into training data: filters, near-duplicate search, mixing and packing."""
