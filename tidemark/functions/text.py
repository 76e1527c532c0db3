"""Text expressions for post normalisation, scoring input and keyword search."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Unicode treats as white space (the set Python's str.isspace
# accepts): ASCII tab to carriage return, the four ASCII separators, space,
# next line, no-break space, ogham space, the en quad to hair space range,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word character for search: any Unicode letter or number, or an apostrophe.
WORD_CHAR = r"\p{L}\p{N}'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_selftext(selftext) -> Column:
    """Body as the collector stores it: each line feed becomes a space, null becomes ''."""
    return F.coalesce(F.translate(_col(selftext), "\n", " "), F.lit(""))


def strip_space(text) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays."""
    return F.btrim(_col(text), F.lit(WHITESPACE))


def compose_text(title, selftext, keep_title_only: bool = False) -> Column:
    """Scoring text: title, one space, body; line feeds become spaces; ends stripped.

    By default a post whose body is null or empty yields null, so title-only posts
    drop out of scoring. With
    ``keep_title_only`` such posts are scored on their title alone.
    """
    body = F.nullif(_col(selftext), F.lit(""))
    if keep_title_only:
        joined = F.concat_ws(" ", _col(title), body)
    else:
        joined = F.concat(_col(title), F.lit(" "), body)
    return strip_space(F.translate(joined, "\n", " "))


def word_pattern(term: str) -> str:
    """Java regex matching ``term`` as a whole word of lower-cased text."""
    return f"(?<![{WORD_CHAR}]){re.escape(term.lower())}(?![{WORD_CHAR}])"


def contains_word(text, term: str) -> Column:
    """True when lower-cased ``text`` holds ``term`` as a whole word; false for null text."""
    hit = F.lower(_col(text)).rlike(word_pattern(term))
    return F.coalesce(hit, F.lit(False))
