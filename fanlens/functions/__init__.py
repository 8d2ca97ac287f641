"""Column expressions shared by the operators. All are built-in Spark expressions (no Python UDFs)."""

from fanlens.functions.columns import (
    compact_day,
    file_day,
    local_date_of_epoch,
    payer,
    round_half_up,
    valid_yyyymmdd,
)
from fanlens.functions.tags import parse_tag_entry, tag_entries
