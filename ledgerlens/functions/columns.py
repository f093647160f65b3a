"""``Column -> Column`` helpers.

Each one is a native Spark expression, so it stays inside whole-stage code generation.
Several of them exist because the obvious Spark spelling runs but gives another answer:
a no-break space survives ``\\s``, ``initcap`` gives ``T-light``, ``[[:punct:]]`` is not a
POSIX class in Java regex, and ``datediff`` counts calendar days rather than elapsed time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Words of ASCII letters and digits, or a lone & or +, with one space between them.
PLAIN_TEXT = r"\A[A-Za-z0-9]++(?: (?:[A-Za-z0-9]++|[&+]))*+\z"
# The same without & and without numbers of two or more digits.
PLAIN_KEYWORDS = (r"\A(?:[0-9]*+[A-Za-z][A-Za-z0-9]*+|[0-9])"
                  r"(?: (?:[0-9]*+[A-Za-z][A-Za-z0-9]*+|[0-9]|\+))*+\z")
MICROS_PER_DAY = 86_400_000_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Text in ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; any other text gives NULL.

    The shape is checked first, then ``try_cast`` rejects impossible dates, so the result
    never depends on the session time zone and never raises under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def to_double(c) -> Column:
    """To double; unparseable values give NULL instead of an error."""
    return _col(c).try_cast("double")


def id_to_text(c) -> Column:
    """A numeric account number as integer text (``17850.0`` gives ``17850``)."""
    return _col(c).try_cast("long").try_cast("string")


def squish(c) -> Column:
    """Collapse every run of Unicode whitespace (no-break space included) to one space, trim."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def title_case(c) -> Column:
    """Title case at Unicode word boundaries: ``T-Light``, ``Poppy's``, ``20cm``, ``U.k.``.

    ``initcap`` under the ``UNICODE`` collation follows ICU word breaks, where an inner
    apostrophe or period does not end a word; the result is collated back to binary.
    """
    return F.collate(F.initcap(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def title_text(c) -> Column:
    """:func:`title_case` of the squished text. Plain text takes a short way to the same result: it has
    no spaces to squish, and its words end at spaces only."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_TEXT), F.initcap(c)).otherwise(title_case(squish(c)))


def clean_description(c, strip_numbers: bool = True) -> Column:
    """Keyword text of a product description.

    In order: lower case; each Unicode punctuation character to a space (symbols such as
    ``+ $ £`` stay); whitespace collapsed and trimmed; then, optionally, standalone numbers
    of two or more digits deleted without trimming again, so doubled spaces may remain. Text
    without any of these is only put in lower case.
    """
    lower = F.lower(_col(c))
    text = squish(F.regexp_replace(lower, r"\p{P}", " "))
    if strip_numbers:
        text = F.regexp_replace(text, r"(?U)\b[0-9]{2,}\b", "")
    return F.when(_col(c).rlike(PLAIN_KEYWORDS), lower).otherwise(text)


def month_start(c) -> Column:
    """First day of the month as a date (``trunc`` keeps NTZ input free of zone shifts)."""
    return F.trunc(_col(c), "month")


def fractional_days(start, end) -> Column:
    """Elapsed days from ``start`` to ``end`` as a double; 12 hours is 0.5."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def is_bad_number(c) -> Column:
    """NULL, NaN or an infinity."""
    c = _col(c)
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def round_half_away(c, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(_col(c), places)
