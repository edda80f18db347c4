"""Convert fitted model parameters to literal columns."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: np.ndarray) -> Column:
    """Build a literal array of doubles with the shape of `values`. Uses JSON to avoid one JVM call per element."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), data_type)
