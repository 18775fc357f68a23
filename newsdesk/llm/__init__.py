"""Training data preparation for language models: filter, deduplicate, redact, mix, tokenize, pack.

Nothing else in the library depends on this package. See its README for an overview.
"""
