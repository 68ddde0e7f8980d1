"""Column expressions that clean text fields. All are native Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expiry text forms, tried in order: ISO first, then month-first US form.
EXPIRY_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# Claim time text forms, tried in order. A date alone means midnight.
CLAIM_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy H:mm", "M/d/yyyy")

# Shapes of the accepted texts. ISO text is cast as it is; month-first text is first rewritten
# in ISO order. The cast then rejects impossible dates and times (Feb 30, hour 25).
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
_US_DATE_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_contact(c: Column | str) -> Column:
    """Keep only ASCII digits, '+' and lower-case 'x', in their order.

    Null stays null; text with none of those characters becomes the empty string. Applying it
    twice changes nothing.
    """
    return F.regexp_replace(_col(c).cast("string"), r"[^0-9x+]", "")


def parse_expiry(c: Column | str, formats: tuple[str, ...] | None = None) -> Column:
    """Expiry text to DATE: outer spaces removed, read as yyyy-MM-dd or M/d/yyyy.

    Impossible dates (Feb 30) and other text give null; the row itself is kept. Each row costs
    at most two pattern checks and one cast. ``formats`` swaps in other datetime patterns,
    tried in order.
    """
    text = F.trim(_col(c))
    if formats is not None:
        return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
    iso = F.when(text.rlike(_ISO_DATE), text)
    normalized = iso.when(text.rlike(_US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2"))
    return normalized.try_cast("date")


def parse_claim_time(c: Column | str) -> Column:
    """Claim time text to TIMESTAMP_NTZ, without any time zone.

    Accepts yyyy-MM-dd HH:mm:ss, yyyy-MM-dd, M/d/yyyy H:mm and M/d/yyyy after trimming; a date
    alone is midnight; impossible dates or times and other text give null. The text is cast to
    a zone-less timestamp, so the result never passes through the session time zone.
    """
    text = F.trim(_col(c))
    normalized = (
        F.when(text.rlike(_ISO_DATE_TIME), text)
        .when(text.rlike(_US_DATE_TIME), F.regexp_replace(text, _US_DATE_TIME, "$3-$1-$2 $4:$5:00"))
        .when(text.rlike(_US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2"))
    )
    return normalized.try_cast("timestamp_ntz")
