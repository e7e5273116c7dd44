"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark inlines an expression at every use, so inside a lambda it would be re-evaluated for each
    element, making the cost quadratic on long text.
    """
    return transform(array(value), body)[0]
