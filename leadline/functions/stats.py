"""Column expressions for correlation statistics and their significance.

Spark has no Student-t or normal distribution function, so the special
functions come from Apache Commons Math, which ships with every Spark
distribution, through ``java_method``. They are evaluated once per test group
(or once per value for Q-Q points), never in a hot per-row join path.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"

# Quartile of the standard normal distribution, qnorm(0.75), used by the Q-Q line.
NORMAL_Q3 = 0.6744897501960817


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_unit(r: Column | str) -> Column:
    """Clamp a correlation to [-1, 1]; NULL stays NULL (unlike least/greatest)."""
    r = _col(r)
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def pearson_agg(y: Column | str, x: Column | str) -> Column:
    """Aggregate: Pearson r over rows where both sides are non-null.

    NULL when fewer than two pairs or when a side has zero variance, never an
    error (``corr`` raises DIVIDE_BY_ZERO under ANSI mode on a constant side).
    """
    y, x = _col(y), _col(x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    r = F.when(
        (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)
    )
    return clamp_unit(r)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); the caller guards against NULL arguments."""
    return F.java_method(
        F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")
    ).cast("double")


def t_test_p(rho: Column | str, n: Column | str) -> Column:
    """Two-sided p of a correlation under Student's t with n-2 degrees of freedom.

    p = 2 P(T >= |t|) with t = rho sqrt((n-2)/(1-rho^2)), which equals the
    regularised incomplete beta I_{1-rho^2}((n-2)/2, 1/2). p = 0 when |rho| = 1
    and NULL when n < 3 or rho is NULL.
    """
    rho, n = _col(rho), _col(n)
    r = F.abs(rho)
    safe_x = F.when(rho.isNull() | (n < 3) | (r >= 1.0), F.lit(0.5)).otherwise(1.0 - r * r)
    safe_a = F.when(n >= 3, (n - 2) / 2.0).otherwise(F.lit(1.0))
    p = regularized_beta(safe_x, safe_a, F.lit(0.5))
    return (
        F.when(rho.isNull() | n.isNull() | (n < 3), F.lit(None).cast("double"))
        .when(r >= 1.0, F.lit(0.0))
        .otherwise(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
    )


def f_test_p(f: Column | str, between: Column, within: Column) -> Column:
    """P(F >= f) for an F distribution with ``between`` and ``within`` degrees of freedom; NULL stays NULL."""
    f = _col(f)
    safe = F.greatest(F.coalesce(f, F.lit(1.0)), F.lit(0.0))
    rest = F.greatest(within, F.lit(1))
    return F.when(f.isNotNull(), regularized_beta(rest / (rest + between * safe), rest / 2, between / 2))


def t_quantile(p: float, freedom: Column) -> Column:
    """Quantile of Student's t by the Cornish-Fisher series: within 1e-7 from 30 degrees of freedom on."""
    z = NormalDist().inv_cdf(p)
    # Polynomials of the published series in z, by rising power of 1 / freedom.
    terms = [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    return sum((F.lit(term) / F.pow(freedom.cast("double"), power) for power, term in enumerate(terms[1:], 1)), F.lit(z))


def normal_upper_tail(z: Column) -> Column:
    """P(Z >= z) for a standard normal Z."""
    return (
        F.java_method(F.lit(_ERF), F.lit("erfc"), (z / math.sqrt(2.0)).cast("double")).cast("double")
        * 0.5
    )


def normal_quantile(p: Column | str) -> Column:
    """Standard normal quantile qnorm(p) = sqrt(2) erfinv(2p - 1), for 0 < p < 1."""
    p = _col(p)
    inner = F.java_method(F.lit(_ERF), F.lit("erfInv"), (p * 2.0 - 1.0).cast("double")).cast("double")
    return F.when((p > 0) & (p < 1), inner * math.sqrt(2.0))


def edgeworth_spearman_p(rho: Column | str, n: Column | str) -> Column:
    """Two-sided Spearman p from the Edgeworth series of Best & Roberts (1975, AS 89).

    The upper tail P(S >= s) is evaluated at s = (n^3-n)(1+|rho|)/6, doubled and
    clamped to [0, 1]. Meant for untied data with 10 <= n <= 1290.
    """
    rho, n = _col(rho), _col(n)
    nd = n.cast("double")
    n3 = nd * nd * nd - nd
    s = n3 * (F.abs(rho) + 1.0) / 6.0
    b = F.lit(1.0) / nd
    x = ((s - 1.0) * 6.0 / n3 - 1.0) * F.sqrt(nd - 1.0)
    y = x * x
    # Series coefficients of algorithm AS 89, in the order they appear in the published formula.
    u = x * b * (
        F.lit(0.2274)
        + b * (F.lit(0.2531) + b * 0.1745)
        + y
        * (
            F.lit(-0.0758)
            + b * (F.lit(0.1033) + b * 0.3932)
            - y
            * b
            * (
                F.lit(0.0879)
                + b * 0.0151
                - y * (F.lit(0.0072) - b * 0.0831 + y * b * (F.lit(0.0131) - y * 0.00046))
            )
        )
    )
    tail = normal_upper_tail(x) + F.exp(-y / 2.0) * u
    p = tail * 2.0
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def round_half_away(x: Column | str, digits: int) -> Column:
    """Round half away from zero; a rounded negative zero becomes plain zero."""
    return F.round(_col(x), digits) + F.lit(0.0)


def fixed_text(x: Column | str, digits: int) -> Column:
    """Round half away from zero and write with exactly ``digits`` decimals; NULL stays NULL."""
    r = round_half_away(x, digits)
    return F.when(r.isNotNull(), F.format_string(f"%.{digits}f", r))


def stars(p: Column | str) -> Column:
    """Significance stars: *** below 0.001, ** below 0.01, * below 0.05."""
    p = _col(p)
    return (
        F.when(p < 0.001, F.lit("***"))
        .when(p < 0.01, F.lit("**"))
        .when(p < 0.05, F.lit("*"))
        .otherwise(F.lit(""))
    )


def p_text(p: Column | str, digits: int = 4) -> Column:
    """p rounded to ``digits`` places with the stars of the rounded value appended."""
    r = round_half_away(p, digits)
    return F.when(r.isNotNull(), F.concat(F.format_string(f"%.{digits}f", r), stars(r)))
