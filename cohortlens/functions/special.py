"""Special functions that Spark lacks, implemented as native SQL expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STIRLING_SHIFT = 10


def log_gamma(value: str) -> Column:
    """Compute the log-gamma function of a positive double, accurate to about 1e-10.

    Evaluates Stirling's series at ``value + 10``, where it is accurate, then undoes the shift
    with the gamma recurrence relation.
    """
    shifted = f"({value} + {_STIRLING_SHIFT}D)"
    stirling = (
        f"({shifted} - 0.5D) * ln({shifted}) - {shifted} + {math.log(2 * math.pi) / 2}D"
        f" + 1 / (12 * {shifted}) - 1 / (360 * pow({shifted}, 3)) + 1 / (1260 * pow({shifted}, 5))"
    )
    rising_factorial = " * ".join(
        f"({value} + {step}D)" for step in range(_STIRLING_SHIFT)
    )
    return expr(f"{stirling} - ln({rising_factorial})")
