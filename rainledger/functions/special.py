"""Special functions missing from Spark SQL, returned as SQL strings so they can be used in SQL lambdas."""

from __future__ import annotations

from collections.abc import Sequence

# Coefficients of Wichura (1988), Algorithm AS 241, highest power first: numerator and
# denominator for the centre of the normal distribution, for its tails and for its far tails.
_CENTRAL_COEFFICIENTS = (
    (
        2.5090809287301226727e3,
        3.3430575583588128105e4,
        6.7265770927008700853e4,
        4.5921953931549871457e4,
        1.3731693765509461125e4,
        1.9715909503065514427e3,
        1.3314166789178437745e2,
        3.3871328727963666080,
    ),
    (
        5.2264952788528545610e3,
        2.8729085735721942674e4,
        3.9307895800092710610e4,
        2.1213794301586595867e4,
        5.3941960214247511077e3,
        6.8718700749205790830e2,
        4.2313330701600911252e1,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.74545014278341407640e-4,
        2.27238449892691845833e-2,
        2.41780725177450611770e-1,
        1.27045825245236838258,
        3.64784832476320460504,
        5.76949722146069140550,
        4.63033784615654529590,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.47593808499534494600e-4,
        1.51986665636164571966e-2,
        1.48103976427480074590e-1,
        6.89767334985100004550e-1,
        1.67638483018380384940,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        1.24266094738807843860e-3,
        2.65321895265761230930e-2,
        2.96560571828504891230e-1,
        1.78482653991729133580,
        5.46378491116411436990,
        6.65790464350110377720,
    ),
    (
        2.04426310338993978564e-15,
        1.42151175831644588870e-7,
        1.84631831751005468180e-5,
        7.86869131145613259100e-4,
        1.48753612908506148525e-2,
        1.36929880922735805310e-1,
        5.99832206555887937690e-1,
        1.0,
    ),
)

# Shifting the argument up by this amount lets the asymptotic series below reach double precision.
_SHIFT = 10


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    sql = f"{coefficients[0]!r}D"
    for coefficient in coefficients[1:]:
        sql = f"({sql} * ({x}) + {coefficient!r}D)"
    return sql


def _rational_function_sql(
    coefficients: tuple[Sequence[float], Sequence[float]], x: str
) -> str:
    return " / ".join(_polynomial_sql(polynomial, x) for polynomial in coefficients)


def normal_quantile(p: str) -> str:
    """Return SQL for the standard normal quantile of a probability strictly between 0 and 1."""
    q = f"({p} - 0.5D)"
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return f"""
        CASE
            WHEN abs({q}) <= 0.425D THEN {q} * {_rational_function_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - {q} * {q}")}
            WHEN {r} <= 5 THEN sign({q}) * {_rational_function_sql(_TAIL_COEFFICIENTS, f"{r} - 1.6D")}
            ELSE sign({q}) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, f"{r} - 5")}
        END
    """


def log_minus_digamma(x: str) -> str:
    """Return SQL for ln(x) - digamma(x) for positive x, in a form that is numerically stable for large x."""
    y = f"({x} + {_SHIFT})"
    series = _polynomial_sql(
        (1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12, 0.0), f"1 / ({y} * {y})"
    )
    recurrence_sum = " + ".join(f"1 / ({x} + {i})" for i in range(_SHIFT))
    return f"({recurrence_sum} - log1p({_SHIFT} / ({x})) + 0.5D / {y} + {series})"


def gamma_function(x: str) -> str:
    """Return SQL for the gamma function of positive x, using Stirling's series."""
    y = f"({x} + {_SHIFT})"
    series = _polynomial_sql(
        (1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12), f"1 / ({y} * {y})"
    )
    recurrence_product = " * ".join(f"({x} + {i})" for i in range(_SHIFT))
    return f"(sqrt(2 * pi()) * exp(({y} - 0.5D) * ln({y}) - {y} + {series} / {y}) / ({recurrence_product}))"
