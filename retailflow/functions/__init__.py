"""Column expressions shared by the operators.

Each function takes and returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from retailflow.functions.text import (
    date_key,
    email_domain,
    hash60,
    leading_iso_date,
    normalise,
    parse_mdy_date,
    phone_number,
)
