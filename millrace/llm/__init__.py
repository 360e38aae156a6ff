"""Operators that turn a raw text corpus into training data for language models.

Each module implements one DataFrame operator; ``queries`` applies them to a folder of datasets. All operators follow
three rules. Empty input yields an empty result with the usual schema. Unused columns are passed through or ignored,
regardless of their names. An added column replaces any existing column with the same name.

Nothing outside this package imports it.
"""
