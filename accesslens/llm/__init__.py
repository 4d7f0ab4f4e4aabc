"""Preparing text for language-model training: scoring, de-duplication, mixing, packing and formatting."""
