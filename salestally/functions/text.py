"""String helpers for decoding, collating and formatting source text for reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collate,
    concat,
    dayofmonth,
    decode,
    lit,
    lpad,
    replace,
    substring,
)

from salestally.functions.columns import ColumnOrName

SOURCE_CHARSET = "ISO-8859-1"
# Ignores case, accents and trailing spaces.
LABEL_COLLATION = "UNICODE_CI_AI_RTRIM"


def decode_text(raw_bytes: ColumnOrName, charset: str = SOURCE_CHARSET) -> Column:
    """Decode source bytes to a Unicode string without trimming."""
    return decode(raw_bytes, charset)


def collate_label(text: ColumnOrName) -> Column:
    """Apply the collation that the reporting system uses to compare labels."""
    return collate(text, LABEL_COLLATION)


def strip_commas(text: ColumnOrName) -> Column:
    """Remove comma thousands separators from a numeric string."""
    return replace(text, lit(","), lit(""))


def slice_text(text: ColumnOrName, start: int, end: int) -> Column:
    """Return the substring from ``start`` to ``end`` (1-based, inclusive), or less if the text is shorter."""
    return substring(text, start, end - start + 1)


def format_dotted_date(day: ColumnOrName) -> Column:
    """Format a date like ``2024.05.9``, zero-padding the year and month but not the day."""
    year, month, day_of_month = (
        extract(day).cast("string") for extract in (F.year, F.month, dayofmonth)
    )
    return concat(
        lpad(year, 4, "0"), lit("."), lpad(month, 2, "0"), lit("."), day_of_month
    )
