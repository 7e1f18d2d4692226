"""Column-level building blocks: name keys, strict dates, ratios."""

from tidewater.functions.dates import month_key, strict_date, week_start
from tidewater.functions.names import (
    apply_aliases,
    display_name,
    fold_accents,
    fold_name,
    normalize_entity,
)
from tidewater.functions.measures import per_scale, ratio

__all__ = [
    "apply_aliases",
    "display_name",
    "fold_accents",
    "fold_name",
    "month_key",
    "normalize_entity",
    "per_scale",
    "ratio",
    "strict_date",
    "week_start",
]
