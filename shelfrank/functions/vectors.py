"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean norm of a numeric array."""
    sum_of_squares = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return sqrt(sum_of_squares)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two numeric arrays of equal length."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
