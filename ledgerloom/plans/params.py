"""Run parameters.

A run fixes one ``as_of`` date (the date the data is judged against, e.g. for
future birth dates) and one ``loaded_at`` timestamp stamped on silver rows.
Loads read the clock once. The defaults are for queries over plain extracts, so
that repeated runs give equal rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_LOADED_AT = dt.datetime(2026, 7, 1, 0, 0, 0)

# Birth dates before this are implausible.
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)


@dataclass(frozen=True)
class RunParams:
    as_of: dt.date = DEFAULT_AS_OF
    loaded_at: dt.datetime = DEFAULT_LOADED_AT

    @classmethod
    def now(cls) -> RunParams:
        """The parameters of a load that starts now (UTC)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return cls(as_of=now.date(), loaded_at=now)
