"""Column expressions on embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(vector: Column) -> Column:
    """Cast the vector to doubles, or return null if any component is null, infinite or NaN."""
    doubles = vector.cast("array<double>")
    return F.when(F.forall(doubles, lambda x: F.abs(x) < float("inf")), doubles)


def quantized(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``; non-finite vectors become null.

    A result that overflows 64 bits raises an error, since ``floor`` would silently clamp it.
    """

    def quantize_component(x: Column) -> Column:
        in_range = (x * scale >= -(2.0**63)) & (x * scale < 2.0**63)
        message = F.format_string(
            f"The component %s times {scale} does not fit in 64 bits", x
        )
        return F.when(in_range, F.floor(x * scale)).otherwise(F.raise_error(message))

    return F.transform(finite_or_null(vector), quantize_component)
