"""Shared helpers for the models."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, nullif, trim, when


def is_test_hub() -> Column:
    """Return whether a row's hub is in the test set, the 25% of the fleet held out from training."""
    return col("loc_id").rlike(r"[0-3]\z")


def normalize_appliance_type(device: Column) -> Column:
    """Trim and lowercase a device description, returning null if the result is empty."""
    return nullif(lower(trim(device)), lit(""))


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit a least-squares model on a few features and return its prediction as a column expression.

    A single aggregation computes the normal equations. They are solved for the minimum-norm correction
    to the first feature, so constant or collinear features are safe. With no training rows, the
    prediction is the first feature.
    """
    feature_columns = [col(name) for name in features]
    residual = col(target) - feature_columns[0]
    product_sums = train_df.agg(
        *(
            F.sum(left * right)
            for left in feature_columns
            for right in [*feature_columns, residual]
        )
    ).first()
    moments = np.array([value or 0.0 for value in product_sums]).reshape(
        len(feature_columns), -1
    )
    weights = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-10)[0]
    corrections = (
        float(weight) * column
        for weight, column in zip(weights, feature_columns, strict=True)
    )
    return reduce(operator.add, corrections, feature_columns[0])


def rated_watts() -> Column:
    """Return a mapping's `watts`, or null for zero or negative values, which indicate an unknown rating."""
    return when(col("watts") > 0, col("watts"))
