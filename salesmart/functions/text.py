"""Text cleanup: outer white-space stripping and folding of typed labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.labels import CYRILLIC_O

# Any Unicode white space plus the ASCII separators U+001C..U+001F, which a
# Unicode-aware strip also treats as white space.
_WS = r"[\s\x{1C}-\x{1F}]"

# The same characters as a set, for character trimming: tab, line feed, vertical tab, form feed,
# carriage return, U+001C..U+001F, space, U+0085, no-break space, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind; null stays null.

    Spark's ``trim`` only removes ASCII spaces, so tabs and no-break spaces
    would survive it; a character-set trim avoids a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def fold_label(col: Column | str, zero_as: str = CYRILLIC_O) -> Column:
    """Fold a typed label to its vocabulary spelling.

    Strips outer white space, lower-cases, reads a digit ``0`` as ``zero_as``
    (Cyrillic ``о`` by default, as typists swap the two) and halves runs of
    spaces in one left-to-right pass (so three spaces become two).
    """
    s = strip_ws(col)
    return F.replace(F.replace(F.lower(s), F.lit("0"), F.lit(zero_as)), F.lit("  "), F.lit(" "))


def collapse_ws(col: Column | str) -> Column:
    """Replace every inner run of white space by one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"(?U){_WS}+", " ")
