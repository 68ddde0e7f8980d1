"""Native column functions: text cleaning, date parsing, exact rounding and sort orders."""
from .ordering import ranked, ranking_order
from .parsing import (
    CLAIM_TIME_FORMATS,
    EXPIRY_FORMATS,
    clean_contact,
    parse_claim_time,
    parse_expiry,
)

__all__ = [
    "CLAIM_TIME_FORMATS",
    "EXPIRY_FORMATS",
    "clean_contact",
    "parse_claim_time",
    "parse_expiry",
    "ranked",
    "ranking_order",
]
