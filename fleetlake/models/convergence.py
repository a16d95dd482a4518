"""Warn when an iterative fit reaches its iteration limit without converging."""

import warnings


class ConvergenceWarning(UserWarning):
    """The fit did not converge and may be inaccurate. Escalate with ``warnings.simplefilter``."""


def warn_if_not_converged(method: str, num_iter: int, max_iter: int) -> None:
    if num_iter >= max_iter:
        message = f"{method} has not converged within {max_iter} steps"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
