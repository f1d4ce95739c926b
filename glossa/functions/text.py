"""Column expressions for cleaning and tokenizing text, evaluated inside the JVM.

Cleaning lower-cases by full Unicode rules, deletes every character that is not an ASCII
letter, a digit or white space, and strips white space at both ends; inner white space is
kept as it is. Tokens are the maximal runs of non-white-space characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's `str.isspace` set of white-space code points. Java's `\s` is ASCII only, so it cannot be used.
# The ASCII part is written character by character, which Java looks up in one table; the rest stands
# behind a range that ASCII characters fail at once. One class of all ranges takes ten times as long.
_ASCII_SPACE = r"\x{09}\x{0a}\x{0b}\x{0c}\x{0d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}"
_OTHER_SPACE = r"\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WHITESPACE = _ASCII_SPACE + _OTHER_SPACE
_NOT_ASCII = r"\x{80}-\x{10ffff}"

# The same white-space set as individual characters, for trimming both ends.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ASCII_KEPT = "abcdefghijklmnopqrstuvwxyz0123456789\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
_ASCII_DELETED = "[" + "".join(f"\\x{{{c:02x}}}" for c in range(128) if chr(c) not in _ASCII_KEPT) + "]+"
_OTHER_DELETED = f"[{_NOT_ASCII}&&[^{_OTHER_SPACE}]]+"
# Cleaned text has no other character beyond ASCII than white space.
_SPACE_RUN = f"[{_ASCII_SPACE}{_NOT_ASCII}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Cleaned text; a null text cleans to the empty string."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    kept = F.regexp_replace(F.regexp_replace(lowered, _ASCII_DELETED, ""), _OTHER_DELETED, "")
    return F.btrim(kept, F.lit(WHITESPACE_CHARS))


def tokenize(cleaned) -> Column:
    """Tokens of an already cleaned text, in order; never an empty token.

    Cleaned text has no white space at either end, so splitting on white-space runs
    yields no empty token except for the empty text, which gives []. The text is named only once here,
    so that Spark doesn't clean it again for each mention.
    """
    return F.array_remove(F.split(_col(cleaned), _SPACE_RUN), "")


def tokens_of(text) -> Column:
    """Tokens of a raw text: clean, then tokenize."""
    return tokenize(clean_text(text))
