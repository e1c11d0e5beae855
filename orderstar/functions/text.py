"""Text clean-up for names and e-mail addresses.

Built from regular expressions rather than ``trim`` and ``initcap``: ``trim``
leaves tabs and newlines, and ``initcap`` only starts a word after a space, so it
writes ``O'neil`` and ``Mary-jane`` where a run of letters should start after any
non-letter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: Unicode separators, ASCII controls
# \t \n \v \f \r, the file/group/record/unit separators and NEL.
_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
STRIP_PATTERN = rf"^{_SPACE}+|{_SPACE}+$"
# A maximal run of letters, or a maximal run of anything else.
RUN_PATTERN = r"(\p{L}+|\P{L}+)"


def strip_space(s: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(s, STRIP_PATTERN, "")


def title_runs(s: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A run starts after any non-letter, so ``o'neil mary-jane`` becomes
    ``O'Neil Mary-Jane``; uncased scripts pass through unchanged.
    """
    pieces = F.regexp_extract_all(s, F.lit(RUN_PATTERN), 1)

    def cap(p: Column) -> Column:
        head = F.substring(p, 1, 1)
        return F.when(
            head.rlike(r"^\p{L}"),
            F.concat(F.upper(head), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p)

    return F.when(s.isNotNull(), F.array_join(F.transform(pieces, cap), ""))


def clean_name(s: Column) -> Column:
    """Strip white space, then title-case each run of letters."""
    return title_runs(strip_space(s))


def clean_email(s: Column) -> Column:
    """Lower-case, then strip white space."""
    return strip_space(F.lower(s))


def canonical(s: Column) -> Column:
    """Stripped, lower-cased form used to spot spellings that split groups."""
    return F.lower(strip_space(s))
