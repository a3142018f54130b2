"""Student's t distribution as a Spark expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Double-exponential quadrature for integrals from 0 to infinity (Takahasi and Mori, 1974): for evenly spaced s,
# the nodes are exp(s - exp(-s)) and the weights are the derivative of that function.
_QUADRATURE_STEPS = [k / 8 for k in range(-28, 36)]
_QUADRATURE_NODES_SQL = ", ".join(
    f"named_struct('at', {math.exp(s - math.exp(-s))!r}D, 'weight', {math.exp(-math.exp(-s)) * (math.exp(s) + 1)!r}D)"
    for s in _QUADRATURE_STEPS
)


def two_sided_p_value(t_stat: str, dof: str) -> Column:
    """Compute the two-sided p-value from the columns ``t_stat`` and ``dof`` (degrees of freedom, at least 1).

    With t = sqrt(dof) sinh(a), the density is proportional to cosh(a)^-dof. The p-value is the ratio of the tail areas
    beyond the observed a and beyond 0, so no gamma function is needed and small p-values keep their relative precision.
    """

    def integrate_tail(start: str) -> str:
        scale = f"(1 / ({dof} * tanh({start}) + sqrt({dof})))"
        log_cosh = f"log1p(2 * pow(sinh(({start} + {scale} * node.at) / 2), 2))"
        integrand = f"exp(-{dof} * {log_cosh})"
        return f"({scale} * aggregate(array({_QUADRATURE_NODES_SQL}), 0D, (area, node) -> area + node.weight * {integrand}))"

    # Numerically stable asinh(x): avoids precision loss for the very small x that large samples produce.
    x = f"(abs({t_stat}) / sqrt({dof}))"
    observed = f"log1p({x} + {x} * {x} / (1 + hypot(1, {x})))"
    return expr(f"{integrate_tail(observed)} / {integrate_tail('0D')}")
