"""Wall-clock time arithmetic.

Trip timestamps have no time zone, so they stay ``TIMESTAMP_NTZ``: a trip from 01:50 to 03:10 lasts
80 minutes on any cluster, even across a daylight saving time transition.
"""

from __future__ import annotations

TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)? *\z"


def parse_timestamp(text: str) -> str:
    """Parse a string with a full date and time, returning null for anything else.

    A plain cast is too lenient: it reads ``2024`` as 2024-01-01 00:00:00 and ignores zone offsets.
    """
    return f"IF({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def to_epoch_seconds(ts: str) -> str:
    """Convert a timestamp to Unix epoch seconds, rounding down.

    ``unix_timestamp`` truncates toward zero, so subtract one second for pre-epoch timestamps with
    fractional seconds.
    """
    is_rounded_up = (
        f"{ts} < TIMESTAMP_NTZ '1970-01-01' AND extract(SECOND FROM {ts}) % 1 > 0"
    )
    return f"(unix_timestamp({ts}) - IF({is_rounded_up}, 1, 0))"


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in seconds, after rounding each down to a whole second."""
    return f"({to_epoch_seconds(end)} - {to_epoch_seconds(start)})"
