"""Rule-based labels built from ``CASE WHEN`` chains.

A rule list is evaluated top to bottom; the first true condition wins and a
NULL condition counts as false, so NULL inputs fall through to the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify(cases: Sequence[tuple[Column, object]], default: object) -> Column:
    """Label from ordered ``(condition, value)`` pairs with a fallback."""
    if not cases:
        return F.lit(default)
    cond, value = cases[0]
    out = F.when(cond, F.lit(value))
    for cond, value in cases[1:]:
        out = out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default))


def value_tier(total: Column, high: float = 1000, medium: float = 500) -> Column:
    """High above ``high``, Medium from ``medium`` up, else Low (NULL is Low)."""
    return classify([(total > high, "High"), (total >= medium, "Medium")], "Low")


def threshold_flag(value: Column, threshold: float, above: str, below: str,
                   inclusive: bool = True) -> Column:
    """Two-way label, e.g. Bulk/Regular for ``quantity >= 3``; NULL gives ``below``."""
    cond = value >= threshold if inclusive else value > threshold
    return classify([(cond, above)], below)


def salary_band(salary: Column, entry_below: float = 50000, mid_below: float = 100000) -> Column:
    """Half-open bands: Entry below 50000, Mid below 100000, else Senior.

    NULL falls through to Senior, and exactly 100000 is Senior.
    """
    return classify([(salary < entry_below, "Entry"), (salary < mid_below, "Mid")], "Senior")


def salary_band_inclusive(salary: Column, low: float = 50000, high: float = 100000) -> Column:
    """Bands with an inclusive middle: Entry Level below ``low``, Mid Level for
    ``low <= salary <= high`` (so 100000 is Mid Level), else Senior Level."""
    return classify(
        [(salary < low, "Entry Level"), (salary.between(low, high), "Mid Level")],
        "Senior Level",
    )
