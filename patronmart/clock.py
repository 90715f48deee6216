"""Default as-of date for jobs."""

import os
from datetime import date

TODAY_ENV_VAR = "PATRONMART_TODAY"


def today() -> date:
    """Return today's date, or the environment override if set (e.g. to rerun an old extract)."""
    override = os.environ.get(TODAY_ENV_VAR)
    return date.fromisoformat(override) if override else date.today()
