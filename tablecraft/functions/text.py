"""Text column functions for splitting addresses and recoding flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions._util import as_col

# Separators of owner-address parts: commas, and periods already inside the address.
# Periods are translated to commas first so the split runs on one literal character,
# which Spark splits without compiling a regular expression per row.
OWNER_PART_SEPARATOR = ","
OWNER_PART_ALSO = "."
# At most this many parts are read; a longer address gives NULL for every part.
MAX_OWNER_PARTS = 4
# Flag recoding: short form (compared ignoring case and trailing spaces) to long form.
YES_NO_CODES = {"Y": "Yes", "N": "No"}


def split_first(col: Column | str, delim: str = ",") -> tuple[Column, Column]:
    """Text before and after the first ``delim``.

    The part before is NULL when there is no delimiter; the part after keeps its leading
    space and any later delimiters, and is the whole text when there is no delimiter.
    Nothing is trimmed.
    """
    c = as_col(col)
    pos = F.instr(c, delim)
    before = F.when(pos > 0, c.substr(F.lit(1), pos - 1))
    after = F.when(pos > 0, c.substr(pos + len(delim), F.length(c))).otherwise(c)
    return before, after


def address_parts(col: Column | str) -> Column:
    """The parts of an address cut at every comma and period, empty parts kept."""
    text = F.translate(as_col(col), OWNER_PART_ALSO, OWNER_PART_SEPARATOR)
    return F.split(text, OWNER_PART_SEPARATOR, -1)


def pick_from_right(parts: Column | str, n: int) -> Column:
    """The n-th element from the right of an ``address_parts`` array.

    A missing or empty part is NULL, and more than four parts give NULL.
    """
    arr = as_col(parts)
    picked = F.try_element_at(arr, F.lit(-n))
    return F.when(F.size(arr) <= MAX_OWNER_PARTS, F.nullif(picked, F.lit("")))


def part_from_right(col: Column | str, n: int) -> Column:
    """The n-th part from the right after cutting at every comma and period.

    A missing or empty part is NULL, and text with more than four parts gives NULL.
    """
    return pick_from_right(address_parts(col), n)


def recode_values(col: Column | str, mapping: dict[str, str]) -> Column:
    """Replace values found in ``mapping`` (compared ignoring case and trailing spaces).

    Keys are given in upper case; other values and NULL pass through unchanged.
    """
    c = as_col(col)
    key = F.upper(F.rtrim(c))
    out = None
    for short, long_form in mapping.items():
        out = F.when(key == short, F.lit(long_form)) if out is None else out.when(key == short, F.lit(long_form))
    return c if out is None else out.otherwise(c)


def recode_yes_no(col: Column | str) -> Column:
    """Y to Yes and N to No, ignoring case and trailing spaces; other values and NULL pass."""
    return recode_values(col, YES_NO_CODES)
