"""Normalised match keys for addresses.

A typed address and a register address are compared through three keys:

* ``text_key``: lower-case, trim outer spaces, then delete every ASCII whitespace character,
  ``.`` and ``-``. Used for street names, abbreviations and towns.
* ``house_key``: lower-case and trim outer spaces only, so ``12 a`` stays apart from ``12a``.
* ``zip_key``: the first four characters of the typed postal code, untrimmed, so a
  ``CH-8400`` entry gives ``CH-8`` and matches nothing.

All of them are JVM built-ins and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by the text key: the ASCII whitespace set (space, tab, LF, VT, FF, CR),
# the dot and the hyphen. No-break spaces are kept.
TEXT_KEY_DELETE = " \t\n\u000b\f\r.-"

# Length of the postal-code prefix compared against the register.
ZIP_KEY_LENGTH = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Lower-case and delete whitespace, dots and hyphens (which also trims the ends).

    ``translate`` with an empty replacement deletes the listed characters; it gives the
    same text as a regular-expression replacement at a fraction of the cost.
    """
    return F.translate(F.lower(_col(c)), TEXT_KEY_DELETE, "")


def house_key(c: Column | str) -> Column:
    """Lower-case a house number and trim its outer spaces; inner spaces are kept."""
    return F.trim(F.lower(_col(c).cast("string")))


def zip_key(c: Column | str, length: int = ZIP_KEY_LENGTH) -> Column:
    """First ``length`` characters of a typed postal code, without trimming."""
    return F.left(_col(c), F.lit(length))


def postal_text(c: Column | str) -> Column:
    """A register postal code as decimal text without padding."""
    return _col(c).cast("string")


def like_contains_pattern(c: Column | str) -> Column:
    """SQL LIKE pattern ``'%' || c || '%'`` for a per-row containment test.

    In the register text ``_`` and ``%`` stay wildcards and a backslash escapes the next
    character. A backslash before an ordinary character is dropped, so that Spark accepts
    the pattern as a lenient SQL engine would; escaped backslashes, ``\\%`` and ``\\_`` are
    kept. A NULL input gives a NULL pattern, which matches nothing.
    """
    pattern = F.concat(F.lit("%"), _col(c), F.lit("%"))
    return F.regexp_replace(pattern, r"(\\[\\%_])|\\(.)", "$1$2")
