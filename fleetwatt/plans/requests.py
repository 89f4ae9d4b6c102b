"""Execution of named queries with caller-supplied string parameters."""

import inspect
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.errors import InvalidQueryError
from fleetwatt.plans.index import named_queries
from fleetwatt.sources.stored import overwrite


@dataclass(frozen=True)
class StoredResult:
    rows: DataFrame
    n_rows: int
    location: str


def run_request(
    spark: SparkSession,
    name: str,
    parameters: Mapping[str, str],
    data_dir: str,
    output_dir: str,
) -> StoredResult:
    """Run a named query on the tables in ``data_dir`` and write the full result to ``output_dir``.

    Nothing is written if the request fails validation in ``answer``.
    """
    output_path = f"{output_dir}/{name}.parquet"
    result_df = overwrite(answer(spark, name, parameters, data_dir), output_path)
    return StoredResult(result_df, result_df.count(), output_path)


def answer(
    spark: SparkSession, name: str, parameters: Mapping[str, str], data_dir: str
) -> DataFrame:
    """Validate the request and return the named query's result. Omitted parameters use their defaults.

    Raises ``InvalidQueryError`` for an unknown query or parameter, an invalid value, or ``start`` after ``end``.
    """
    if name not in named_queries():
        raise InvalidQueryError(f"there is no query named {name}")
    accepted = get_query_parameters(name)
    if unknown := parameters.keys() - accepted.keys():
        raise InvalidQueryError(
            f"{name} takes {', '.join(accepted) or 'no parameters'}, not {', '.join(sorted(unknown))}"
        )
    kwargs = {key: parameter.default for key, parameter in accepted.items()}
    kwargs |= {
        key: _parse_parameter(accepted[key], raw_value)
        for key, raw_value in parameters.items()
    }
    if (kwargs.get("start") or date.min) > (kwargs.get("end") or date.max):
        raise InvalidQueryError(
            f"start {kwargs['start']} is later than end {kwargs['end']}"
        )
    return named_queries()[name](spark, data_dir, **kwargs)


def get_query_parameters(name: str) -> dict[str, inspect.Parameter]:
    """Return a named query's parameters, excluding ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(named_queries()[name]).parameters.items())[2:])


def _parse_parameter(parameter: inspect.Parameter, raw_value: str) -> object:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    try:
        if param_type is str:
            return raw_value
        if param_type is date and re.fullmatch(r"\d{4}-\d\d-\d\d", raw_value):
            return date.fromisoformat(raw_value)
        if param_type is float and math.isfinite(float(raw_value)):
            return float(raw_value)
        if param_type is int and int(raw_value) > 0:
            return int(raw_value)
    except ValueError:
        pass
    expected = {
        date: "a day written yyyy-MM-dd",
        float: "a number",
        int: "a positive whole number",
    }[param_type]
    raise InvalidQueryError(f"{parameter.name} must be {expected}, not {raw_value!r}")
