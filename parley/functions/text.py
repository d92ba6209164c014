"""Sender roles, stage ranks and blank-text tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two roles a chat participant can have.
COURIER = "Courier"
CUSTOMER = "Customer"
ROLES = (COURIER, CUSTOMER)

# App types a sender can write from.
APP_TYPES = ("Customer iOS", "Customer Android", "Courier iOS", "Courier Android")

# Valid three-letter city codes, alphabetical.
CITY_CODES = (
    "AGP", "ALC", "BCN", "BIO", "GRO", "GRX", "IBZ", "LCG", "LEI", "LPA", "MAD",
    "MAH", "MJV", "ODB", "OVD", "PMI", "PNA", "QGJ", "REU", "SCQ", "SDR", "SLM",
    "TFN", "TFS", "VGO", "VIT", "VLC", "VLL", "XRY", "YJD", "ZAZ",
)

# Delivery stages in the order an order passes through them, ranked 1 to 3.
STAGES = ("PICKING_UP", "DELIVERING", "DELIVERED")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sender_type(app_type: Column | str) -> Column:
    """Leading run of ASCII letters, digits and underscores: 'Courier iOS' → 'Courier'.

    A value starting with anything else gives '', NULL stays NULL.
    """
    return F.regexp_extract(_col(app_type), r"^[A-Za-z0-9_]+", 0)


def sender_role(app_type: Column | str) -> Column:
    """'Courier' or 'Customer' when the sender type is exactly that, else NULL."""
    st = sender_type(app_type)
    return F.when(st.isin(*ROLES), st)


def sent_by(role: str, app_type: Column | str = "senderAppType") -> Column:
    """True when the sender type is exactly ``role`` (case-sensitive); NULL senders are
    never a match."""
    return F.coalesce(sender_type(app_type) == F.lit(role), F.lit(False))


def stage_rank(stage: Column | str) -> Column:
    """1, 2, 3 for the known stages in delivery order, 0 for anything else or NULL."""
    s = _col(stage)
    expr = F.when(s == STAGES[0], 1)
    for rank, name in enumerate(STAGES[1:], start=2):
        expr = expr.when(s == name, rank)
    return expr.otherwise(0)


def is_blank(c: Column | str) -> Column:
    """Text that is empty or only white space, no-break space included; NULL for NULL."""
    return _col(c).cast("string").rlike(r"^[ \t\n\x0B\f\r\u00A0]*$")
