"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and names of columns and returns a DataFrame:
main-text extraction, sequence packing, benchmark decontamination, resharding,
quality classification, URL filtering, document fingerprints, near-duplicate
grouping, secret scanning and language identification. ``jobs`` applies them to
the tables of a dataset folder.
"""
