"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package.
"""
