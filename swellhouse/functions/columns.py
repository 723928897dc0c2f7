"""The argument type shared by all column functions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

type Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Parse a string as a SQL expression (usually a column name), or return a Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression
