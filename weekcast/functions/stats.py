"""Distribution tail functions for drift p-values.

They are evaluated on tables with one row per examined column, so they
run as small vectorised pandas UDFs over per-column statistics, never
over data rows.
"""

from __future__ import annotations

import itertools
import math
import sys
from statistics import NormalDist

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's functions to Python workers by value, so the UDFs
# work even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STD_NORMAL = NormalDist()


def normal_sf(z: float) -> float:
    """Upper tail of the standard normal distribution."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def kolmogorov_sf(x: float) -> float:
    """P(K > x) of the Kolmogorov distribution:
    2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 x^2), limited to [0, 1].

    For small x the alternating series converges slowly, so the
    equivalent theta-function form of the distribution function is used
    there instead.
    """
    if x <= 0:
        return 1.0
    if x < 1.0:
        s = 0.0
        for k in range(1, 50):
            s += math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * x * x))
        p = 1.0 - math.sqrt(2 * math.pi) / x * s
    else:
        p = 0.0
        for k in range(1, 101):
            p += 2 * (-1) ** (k - 1) * math.exp(-2 * k * k * x * x)
    return min(1.0, max(0.0, p))


def _gamma_p_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    n = a
    while True:  # the terms shrink once n exceeds x
        n += 1
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-15:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_q_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution (regularised upper
    incomplete gamma function Q(dof / 2, stat / 2))."""
    if dof <= 0:
        return 1.0
    if stat <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_p_series(a, x))
    return min(1.0, _gamma_q_fraction(a, x))


def _map(fn, *series):
    out = []
    for vals in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            out.append(None)
        else:
            out.append(fn(*[float(v) for v in vals]))
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def ks_p_value(x: pd.Series) -> pd.Series:
    return _map(kolmogorov_sf, x)


@pandas_udf(DoubleType())
def chi2_p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _map(chi2_sf, stat, dof)


@pandas_udf(DoubleType())
def two_sided_normal_p_value(z: pd.Series) -> pd.Series:
    return _map(lambda v: 2.0 * normal_sf(abs(v)), z)
