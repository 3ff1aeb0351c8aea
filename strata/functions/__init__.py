"""Column expressions shared by the warehouse operators."""

from strata.functions.keys import (OPEN_END, open_end, surrogate_key, utc_date)

__all__ = ["OPEN_END", "open_end", "surrogate_key", "utc_date"]
