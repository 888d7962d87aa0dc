"""LLM training data preparation: filtering, deduplication, formatting and packing.

Nothing else in ``ticktally`` depends on this package.
"""
