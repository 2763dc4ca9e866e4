"""Lenient parsing of the text fields of raw order exports.

Exports hold every field as text, typed by hand, so numbers and dates arrive
in several spellings.  These expressions decide what counts as a value and
what falls back to a default, without raising on bad input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  'NaN', 'inf', currency symbols and words are not numbers.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Day-first order time: d/M/yyyy, optionally followed by one space and
# H:mm or H:mm:ss on a 24-hour clock.
ORDER_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c) -> Column:
    """True when the trimmed text is a plain number; false for null."""
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_NUMBER), F.lit(False))


def lenient_long(c) -> Column:
    """Whole units from text: a plain number truncated toward zero, else 0."""
    text = F.trim(_col(c))
    # Whole numbers are read as such: a double keeps only about 16 digits.
    whole = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))
    value = F.coalesce(whole, F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double").try_cast("long")))
    return F.coalesce(value, F.lit(0).cast("long"))


def lenient_double(c) -> Column:
    """A price from text: a plain number, else 0.0."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def parse_order_time(c) -> Column:
    """Read day-first order time text as a zone-less timestamp.

    A date alone means midnight.  Impossible dates (31/02), hours past 23,
    minutes or seconds past 59, other layouts, empty text and null give null.
    The text is checked against the strict layout, its date is reordered to
    year-month-day, and the result is cast to a timestamp without time zone,
    so no session zone applies.
    """
    text = _col(c)
    iso = F.regexp_replace(text, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$2-$1")
    return F.when(text.rlike(ORDER_TIME), iso.try_cast("timestamp_ntz"))


def is_valid_order_time(c) -> Column:
    """True when the text parses as an order time; false for null."""
    return parse_order_time(c).isNotNull()
