"""Operators that turn raw text into language-model training data: cleaning, deduplication,
scoring, tokenising and packing.  Nothing outside this subpackage imports it."""
