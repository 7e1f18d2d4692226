"""Place-name keys built from built-in Column expressions (no Python per row).

A raw name becomes a join key in four steps: strip outer spaces, upper-case,
fold a fixed set of accented capitals to ASCII, then replace whole names
through an alias map.  Only the space character is stripped, so tabs and
non-breaking spaces survive, as do accents outside the fold set (such as Å).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals folded to ASCII, grouped by the letter they become:
# ÁÀÂÃÄ→A, ÉÈÊË→E, ÍÌÎÏ→I, ÓÒÔÕÖ→O, ÚÙÛÜ→U, Ç→C, Ñ→N.  Nothing else folds.
ACCENT_FOLDS: dict[str, str] = {
    "A": "ÁÀÂÃÄ",
    "E": "ÉÈÊË",
    "I": "ÍÌÎÏ",
    "O": "ÓÒÔÕÖ",
    "U": "ÚÙÛÜ",
    "C": "Ç",
    "N": "Ñ",
}

FOLD_FROM = "".join(src for src in ACCENT_FOLDS.values())
FOLD_TO = "".join(dst * len(src) for dst, src in ACCENT_FOLDS.items())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Replace the folded accented capitals with their ASCII letter."""
    return F.translate(_col(c), FOLD_FROM, FOLD_TO)


def fold_name(c: Column | str) -> Column:
    """Trim outer spaces, upper-case and fold accents; NULL stays NULL."""
    return fold_accents(F.upper(F.trim(_col(c))))


def alias_map_column(aliases: Mapping[str, str]) -> Column:
    """A literal map Column from whole folded names to their replacements."""
    pairs = []
    for src, dst in aliases.items():
        pairs += [F.lit(src), F.lit(dst)]
    return F.create_map(*pairs)


def apply_aliases(key: Column, aliases: Mapping[str, str]) -> Column:
    """Replace a whole name found in ``aliases``; other names pass through.

    One map lookup, so the expression stays the same size however many
    aliases there are (a chain of CASE expressions would nest the key once
    per alias).  Chains are not followed.
    """
    if not aliases:
        return key
    return F.coalesce(F.try_element_at(alias_map_column(aliases), key), key)


def normalize_entity(c: Column | str, aliases: Mapping[str, str]) -> Column:
    """Join key of a free-text place name: fold, then one alias lookup."""
    return apply_aliases(fold_name(c), aliases)


def display_name(c: Column | str) -> Column:
    """Lower-case, then capitalise each letter at the start or after a space.

    ``GUINEA-BISSAU`` gives ``Guinea-bissau``; accents are not restored.
    """
    return F.initcap(F.lower(_col(c)))
