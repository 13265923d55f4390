"""Text helpers shared by the corpus operators: null is treated as empty, and ASCII whitespace separates words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Match any run of whitespace except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return F.regexp_replace(null_to_empty(text), _IRREGULAR_SPACE, " ")


def split_words(text: Column | str) -> Column:
    """Split the text into an array of words."""
    return F.array_remove(F.split(collapse_whitespace(text), " "), "")
