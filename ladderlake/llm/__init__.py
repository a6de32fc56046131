"""Operators that prepare text for language-model training: fingerprints, de-duplication, filters, mixing."""
