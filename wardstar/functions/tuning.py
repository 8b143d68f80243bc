"""Expression wrappers that improve performance without changing results."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def isolate_codegen(value: Column) -> Column:
    """Force an expression into its own generated method without changing its value.

    Whole-stage codegen inlines all expressions into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes: with 17 cleaned fields, that nearly halves throughput. Using an
    expression twice triggers subexpression elimination, which evaluates it once in its own method.
    """
    return F.greatest(value, value)


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build one literal from a possibly nested list; `lit` would send it to the JVM per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
