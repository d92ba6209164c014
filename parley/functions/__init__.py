"""Column builders: time parsing, sender roles, raw JSON typing and quality checks."""

from parley.functions.text import is_blank, sender_role, sender_type, stage_rank
from parley.functions.time import (
    epoch_seconds, parse_sent_time, seconds_apart, utc_date, utc_hour,
)

__all__ = [
    "epoch_seconds", "is_blank", "parse_sent_time", "seconds_apart", "sender_role",
    "sender_type", "stage_rank", "utc_date", "utc_hour",
]
