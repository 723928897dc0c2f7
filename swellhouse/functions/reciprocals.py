"""Separable approximation of 1 / (x + y) as a dot product of factors of x and factors of y.

For any positive poles p, let B_k(x) be the product of (x - p) / (x + p) over the first k of them, and
let the factor for the next pole be B_k(x) * sqrt(2p) / (x + p). These are the Takenaka-Malmquist
functions, and the dot product of n of them is exactly (1 - B_n(x) * B_n(y)) / (x + y). Poles are added
until the residual falls below double-precision rounding error, so a pairwise sum over a group needs only
the group's summed factors.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_NUM_CANDIDATES = 4096
_TOLERANCE = sys.float_info.epsilon / 4


def compute_poles(min_value: float, max_value: float) -> list[float]:
    """Greedily select poles for a positive range. The pole count grows logarithmically with the range's width."""
    candidates = np.geomspace(min_value, max_value, _NUM_CANDIDATES)
    poles, residual = [], np.ones(_NUM_CANDIDATES)
    while residual.max() > _TOLERANCE:
        poles.append(float(candidates[residual.argmax()]))
        residual *= ((candidates - poles[-1]) / (candidates + poles[-1])) ** 2
    return poles


def reciprocal_factors(value: str, poles: Sequence[float]) -> Column:
    """Return an array of factors for the column `value`, one per pole."""
    return expr(f"""aggregate(
            array({", ".join(f"{pole!r}D" for pole in poles)}),
            struct(CAST(array() AS ARRAY<DOUBLE>) AS factors, 1D AS product),
            (so_far, pole) -> struct(
                array_append(so_far.factors, so_far.product * sqrt(2 * pole) / ({value} + pole)) AS factors,
                so_far.product * ({value} - pole) / ({value} + pole) AS product)
        ).factors""")
