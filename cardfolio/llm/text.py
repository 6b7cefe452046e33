"""Column expressions for processing document text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# In Java regular expressions, \S matches anything except the six characters above.
WORD_PATTERN = r"\S+"
KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Build a composite key that distinguishes documents even when ``doc_id`` is null or shared by several texts."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z. ``translate`` is slow, so pure ASCII text uses ``lower`` instead."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def word_ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams. Fewer than ``n`` words yield one shorter n-gram; an empty array yields none."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *(get(words, start + offset) for offset in range(n)))

    starts = sequence(lit(0), greatest(size(words) - n, lit(0)))
    return when(size(words) > 0, transform(starts, build_ngram)).otherwise(words)
