"""Column functions shared by the jobs."""

from starlane.functions.columns import (
    business_date,
    date_key,
    date_parts,
    full_name,
    month_start,
    net_amount,
    row_fingerprint,
    utc_date,
    utc_instant,
)

__all__ = [
    "business_date", "date_key", "date_parts", "full_name", "month_start",
    "net_amount", "row_fingerprint", "utc_date", "utc_instant",
]
