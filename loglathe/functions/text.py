"""Text helpers."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_like,
    repeat,
    substring_index,
    translate,
    upper,
    when,
)

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def without_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so that non-ASCII letters are never mapped to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def upper_case(text: Column | str) -> Column:
    """Uppercase text with an ASCII fast path, since `upper` takes seconds to load Unicode tables on each executor."""
    is_ascii = octet_length(text) == length(text)
    return when(
        is_ascii, translate(text, string.ascii_lowercase, string.ascii_uppercase)
    ).otherwise(upper(text))


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to at least `width` characters, without truncating longer text."""
    return concat(text, repeat(lit(" "), width - length(text)))


def url_path(url: Column | str) -> Column:
    """Strip the query string from a URL."""
    return substring_index(url, "?", 1)


def phrase_count(text: Column | str, phrase: str) -> Column:
    """Count the occurrences of `phrase` as consecutive whole words.

    Words are sequences of letters and digits; any other character is a separator. Matching ignores
    ASCII case, and occurrences may overlap: "a a" occurs twice in "a a a".
    """
    words = re.findall(r"[^\W_]+", phrase)
    if not words:
        raise ValueError(f"the phrase {phrase!r} holds no word")
    word_char = f"[{_WORD_CHARACTERS}]"
    separator = f"[^{_WORD_CHARACTERS}]"
    tail_pattern = "".join(f"{separator}++{word}" for word in words[1:])
    # Prepend a space to the text so that its first word also follows a separator. Matching the separator
    # is safer than a lookbehind, which Java applies to only half of a surrogate pair.
    pattern = f"(?i){separator}{words[0]}(?={tail_pattern}(?!{word_char}))"
    # Most texts do not contain the first word, so short-circuit on this much cheaper check.
    lacks_first_word = ~regexp_like(text, lit(f"(?i){words[0]}"))
    return when(lacks_first_word, 0).otherwise(
        regexp_count(concat(lit(" "), text), lit(pattern))
    )
