"""Per-row gradient and hessian of custom boosting objectives, as column expressions.

Spark's boosted trees take no custom objective, so these are evaluated over a table of raw
scores - for analysis, or for a learner that accepts per-row gradients.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x.cast("double")))


def weighted_logloss_terms(x: Column, y: Column, pos_weight: float = 2.0) -> tuple[Column, Column]:
    """Gradient and hessian of the logistic loss with the positive class weighted."""
    q = sigmoid(x)
    w = F.lit(float(pos_weight))
    grad = F.when(y == 1, w * (q - 1.0)).otherwise(q)
    hess = F.when(y == 1, w * q * (1.0 - q)).otherwise(q * (1.0 - q))
    return grad, hess


def focal_terms(x: Column, y: Column, alpha: float = 0.25, gamma: float = 2.0) -> tuple[Column, Column]:
    """Gradient and hessian by the original focal-objective formulas (kept as written there).

    They are null where a logarithm of 0 occurs in double arithmetic (``q`` rounding to 0 for
    a positive or to 1 for a negative row).
    """
    q = sigmoid(x)
    a, g = F.lit(float(alpha)), F.lit(float(gamma))
    one = F.lit(1.0)
    nq = one - q
    grad_pos = a * (q - one) * F.pow(nq, g - one) * (g * q * F.log(q) + q - one)
    hess_pos = a * F.pow(nq, g - 2.0) * (q * (g * (2.0 * q - one) - q) + F.pow(nq, 2.0))
    grad_neg = -(one - a) * q * F.pow(nq, g - one) * (g * nq * F.log(nq) + q)
    hess_neg = (one - a) * q * F.pow(nq, g - 2.0) * (nq * (g * (one - 2.0 * q) + q) + F.pow(q, 2.0))
    log_zero = F.when(y == 1, q <= 0.0).otherwise(nq <= 0.0)
    grad = F.when(~log_zero, F.when(y == 1, grad_pos).otherwise(grad_neg))
    hess = F.when(~log_zero, F.when(y == 1, hess_pos).otherwise(hess_neg))
    return grad, hess


def published_focal_terms(x: Column, y: Column, alpha: float = 0.25,
                          gamma: float = 2.0) -> tuple[Column, Column]:
    """Gradient of the published focal loss FL = -a_t (1 - p_t)^g log(p_t) w.r.t. the raw score,
    with a Gauss-Newton hessian bound; for comparison with ``focal_terms``."""
    q = sigmoid(x)
    one = F.lit(1.0)
    pt = F.when(y == 1, q).otherwise(one - q)
    at = F.when(y == 1, F.lit(alpha)).otherwise(F.lit(1.0 - alpha))
    sign = F.when(y == 1, one).otherwise(-one)
    g = F.lit(float(gamma))
    dfl_dpt = at * (g * F.pow(one - pt, g - one) * F.log(pt) - F.pow(one - pt, g) / pt)
    grad = dfl_dpt * sign * q * (one - q)
    hess = at * F.pow(one - pt, g) * q * (one - q)
    return grad, hess
