"""Text normalization and tokenization. Input text is never truncated."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from fareground.functions import ColumnOrName, as_column

_WORD = "[a-z]+"


def normalize_letters(text: ColumnOrName) -> Column:
    """Lowercase the text and replace each run of characters other than a-z and space with one space."""
    return regexp_replace(lower(text), "[^a-z ]+", " ")


def words(text: ColumnOrName) -> Column:
    """Lowercase the text and tokenize it into maximal runs of a-z, in order."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _in_list_sql(word_list: Collection[str]) -> str:
    """Build a SQL ``IN`` clause for a hash lookup. A SQL string takes one Py4J call instead of one per word.

    Tokens contain only a-z, so other entries are dropped and no escaping is needed.
    """
    return (
        "IN ('"
        + "', '".join(word for word in word_list if re.fullmatch(_WORD, word))
        + "')"
    )


def is_in_word_list(token_col: str, word_list: Collection[str]) -> Column:
    """Check whether the token in ``token_col`` is in ``word_list``."""
    return expr(f"`{token_col}` {_in_list_sql(word_list)}")


def remove_words(tokens_col: str, word_list: Collection[str]) -> Column:
    """Filter ``tokens_col`` to the tokens not in ``word_list``, preserving order and duplicates."""
    return expr(f"filter(`{tokens_col}`, token -> token NOT {_in_list_sql(word_list)})")


def keep_words(tokens_col: str, word_list: Collection[str]) -> Column:
    """Filter ``tokens_col`` to the tokens in ``word_list``, preserving order and duplicates."""
    return expr(f"filter(`{tokens_col}`, token -> token {_in_list_sql(word_list)})")


def has_any_word(tokens_col: str, word_list: Collection[str]) -> Column:
    """Check whether ``tokens_col`` contains any word in ``word_list``."""
    return expr(f"exists(`{tokens_col}`, token -> token {_in_list_sql(word_list)})")


def join_with_spaces(values: ColumnOrName) -> Column:
    """Join an array of words or numbers into a space-separated string."""
    return array_join(as_column(values).cast("array<string>"), " ")
