"""Default parameters of the named queries.

Date-range queries default to all dates, so that new rows never fall outside; the preset period is
the dashboard's first choice, the last 7 days.  Loads stamp rows with a fixed
``LOAD_TS`` so a rerun produces the identical table.
"""

START_DATE = "0001-01-01"
END_DATE = "9999-12-31"
PRESET = 7
LOAD_TS = "2026-03-01 00:00:00"
PANELS: tuple[str, ...] = ()
TESTS: tuple[str, ...] = ()


def sql_params() -> dict[str, str]:
    """The same defaults as text for the reference SQL of each query."""
    return {"start_date": START_DATE, "end_date": END_DATE, "preset": str(PRESET),
            "load_ts": LOAD_TS}
