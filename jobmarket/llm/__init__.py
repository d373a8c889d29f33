"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames: language identification, quality
rules on repetition, near-duplicate grouping, benchmark decontamination, byte
pair encoding, URL filters, sharding, toxicity scoring, chat formatting and web
archives. ``queries`` applies them to tables stored under one folder.
"""
