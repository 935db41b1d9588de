"""Weights that bring a sample to known population shares.

Respondents are counted by cell (one code of each weighting variable); the
factors are fitted on these few counts by adjusting one variable after the
other until all shares are met, and every row looks its factors up.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveytab.functions import col_of

Targets = Mapping[str, Mapping[int, float]]

TOLERANCE = 1e-9
MAX_ROUNDS = 10_000


def fitted_factors(cells: Mapping[tuple[int, ...], int], targets: Targets) -> dict[str, dict[int, float]]:
    """A factor for each code of each variable, such that the weights average 1 and meet the targets.

    Targets that nobody falls under are dropped and the others scaled to the whole.
    """
    total = sum(cells.values())
    names = list(targets)
    factors = {name: {code: 1.0 for code in targets[name]} for name in names}
    wanted = {}
    for i, name in enumerate(names):
        present = {code: share for code, share in targets[name].items() if any(cell[i] == code for cell in cells)}
        wanted[name] = {code: total * share / sum(present.values()) for code, share in present.items()}

    def sums(i: int) -> dict[int, float]:
        found = dict.fromkeys(wanted[names[i]], 0.0)
        for cell, n in cells.items():
            found[cell[i]] += n * reduce(lambda w, j: w * factors[names[j]][cell[j]], range(len(names)), 1.0)
        return found

    for _ in range(MAX_ROUNDS):
        if all(abs(found - wanted[name][code]) <= TOLERANCE * total for i, name in enumerate(names) for code, found in sums(i).items()):
            return factors
        for i, name in enumerate(names):
            for code, found in sums(i).items():
                factors[name][code] *= wanted[name][code] / found if found else 1.0
    raise ValueError("the targets can't be met together")


def population_weight(df: DataFrame, targets: Targets) -> Column:
    """The weight of each row; 1 for a row without a target in each variable."""
    fits = reduce(Column.__and__, [F.coalesce(col_of(name).isin(*codes), F.lit(False)) for name, codes in targets.items()])
    rows = df.where(fits).groupBy(*[col_of(name) for name in targets]).count().collect()
    factors = fitted_factors({tuple(r)[:-1]: r["count"] for r in rows}, targets)
    weight = F.lit(1.0)
    for name, codes in factors.items():
        weight = weight * reduce(lambda found, x: found.when(col_of(name) == x[0], F.lit(x[1])), codes.items(), F)
    return F.when(fits, weight).otherwise(F.lit(1.0))
