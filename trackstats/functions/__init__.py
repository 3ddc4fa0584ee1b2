"""Column expressions shared by the reports."""

from trackstats.functions.calendar import calendar_parts, decade, release_day
from trackstats.functions.genres import WORD_PATTERN, genre_family, label_words, last_word
from trackstats.functions.numbers import as_number, as_truncated_int
from trackstats.functions.titles import normalize_alnum, normalize_letters, plain_text, quote_title, title_words

__all__ = [
    "WORD_PATTERN",
    "as_number",
    "as_truncated_int",
    "calendar_parts",
    "decade",
    "genre_family",
    "label_words",
    "last_word",
    "normalize_alnum",
    "normalize_letters",
    "plain_text",
    "quote_title",
    "release_day",
    "title_words",
]
