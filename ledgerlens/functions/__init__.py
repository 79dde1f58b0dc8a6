"""Column-level helpers; each returns a native Spark ``Column`` expression."""

from ledgerlens.functions.hashing import hex_slice_value, seeded_md5
from ledgerlens.functions.money import amount_or_null, cents, from_cents
from ledgerlens.functions.text import join_labels, one_line
from ledgerlens.functions.timestamps import (
    format_date, format_timestamp, parse_date, parse_wallclock,
)

__all__ = [
    "amount_or_null", "cents", "format_date", "format_timestamp", "from_cents",
    "hex_slice_value", "join_labels", "one_line", "parse_date", "parse_wallclock", "seeded_md5",
]
