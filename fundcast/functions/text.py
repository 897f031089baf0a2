"""Tokenization and term weighting expressions."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a sequence of ASCII letters, digits and underscores in lowercased text.
TOKEN_PATTERN = r"\w+"


def tokens(text: Column) -> Column:
    """Tokenize text, preserving order and duplicates. Null text returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def is_stop_word(token: Column, stop_words: Collection[str]) -> Column:
    """Check whether a token is in the lowercased stop word list."""
    return token.isin(sorted({word.lower() for word in stop_words}))


def remove_stop_words(token_array: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(token_array, lambda token: ~is_stop_word(token, stop_words))


def inverse_document_frequency(doc_freq: Column, n_documents: Column) -> Column:
    """Compute the smoothed IDF: ``ln((n_documents + 1) / (doc_freq + 1))``."""
    return F.log((n_documents + 1) / (doc_freq + 1))
