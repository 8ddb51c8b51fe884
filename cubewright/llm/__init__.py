"""Preparing text for language-model training: filtering, near-duplicates,
decontamination, pseudonyms, packing, sharding, scoring and token files.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables. Nothing outside this package imports it.
"""
