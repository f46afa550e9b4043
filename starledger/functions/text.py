"""Text cleaning as Spark column expressions.

Every function here takes and returns a ``Column`` and compiles to built-in
JVM expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at either end of a cell by ``strip_text``: the Unicode
# whitespace that Python's ``str.strip()`` removes, as code points.
STRIP_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts a spreadsheet reader treats as missing values (besides the empty
# string): the default NA markers of the common Python spreadsheet reader.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# A word starts after any character that has no letter case.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_AFTER_UNCASED = f"(?<=[^{_CASED}])"
# A word that starts after anything but a space.
_INNER_WORD = f"[^ {_CASED}][{_CASED}]"

PLAIN_WORDS = r"\A[A-Za-z ]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is untouched.

    Spark's plain ``trim`` only removes ASCII spaces, so the character set is
    given explicitly. ``btrim`` with a character set is linear and regex-free.
    """
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


def same_spelling(c: Column | str) -> Column:
    """Text in lower case with every run of whitespace as one space, so that
    spellings which differ in nothing else become equal."""
    return F.lower(F.regexp_replace(_col(c), f"[{STRIP_CHARS}]+", " "))


def title_case(c: Column | str) -> Column:
    """Title-case text: a cased letter after an uncased character (or at the
    start) becomes title case, every other cased letter lower case.

    ``initcap`` alone only starts words after spaces (``e-mail`` would stay
    ``E-mail``), so the text is split after every uncased character and each
    piece is capitalised on its own.
    """
    col = _col(c)
    pieces = F.split(col, _AFTER_UNCASED)
    # In most texts only spaces come before a word, so they need no split.
    return F.when(col.rlike(PLAIN_WORDS) | ~col.rlike(_INNER_WORD), F.initcap(col)).otherwise(F.array_join(F.transform(pieces, lambda p: F.initcap(p)), ""))


def null_if_missing(c: Column | str) -> Column:
    """Null for an empty cell, the empty string or a missing-value token."""
    col = _col(c)
    return F.when(col.isin(*MISSING_TOKENS) | (col == F.lit("")), F.lit(None)).otherwise(col)


def null_missing_cells(cells: Column | str) -> Column:
    """Apply ``null_if_missing`` to every element of an array of cell texts."""
    return F.transform(_col(cells), null_if_missing)
