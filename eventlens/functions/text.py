"""Word tokens of free text, computed JVM-side.

Text is lower-cased by Unicode default case rules, then split at every character
other than an ASCII letter, digit or underscore; empty pieces are dropped. So
'Größe a_b' gives gr, e, a_b, and "Who's" gives who, s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: anything but ASCII letters, digits and underscore.
NON_WORD = "[^A-Za-z0-9_]+"


def words(text: Column, pattern: str = NON_WORD) -> Column:
    """The array of word tokens of a text (empty pieces dropped); null text gives []."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), pattern)
    return F.filter(pieces, lambda w: w != "")
