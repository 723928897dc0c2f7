"""Run the data quality checks that analysts configure in a table, which supplement those declared in code."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from swellhouse.operators.frames import with_columns, union_all
from swellhouse.plans.catalog import MODELS, Catalog
from swellhouse.plans.daylight import build_local_days, with_daylight
from swellhouse.quality.checks import (
    Check,
    QueryCheck,
    RowCheck,
    build_declarations,
    find_failing_rows,
    not_null,
    relationship,
    store_results,
    unique,
)
from swellhouse.quality.suite import DECLARED_CHECKS
from swellhouse.runs import DEFAULT_AS_OF
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import CHECK_LIST, SPOT_HOUR_KEY
from swellhouse.storage.scratch import materialize
from swellhouse.storage.warehouse import Warehouse

# Maximum number of distinct checks per query plan. Longer lists run in batches.
CHECKS_PER_BATCH = 400

_NUMERIC_VIOLATION_CONDITIONS = {
    "valid_angle": "NOT BETWEEN 0 AND 360",
    "non_negative": "< 0",
    "positive": "<= 0",
}
_CHECK_KINDS = (
    "not_null",
    "unique",
    "relationships",
    "accepted_values",
    *_NUMERIC_VIOLATION_CONDITIONS,
)
_CHECK_ALIASES = {
    "mean_range": "mean_between_extremes",
    "no_overlap": "periods_do_not_overlap",
    "one_active": "one_active_station",
    "index_null": "surf_index_not_null",
}


class InvalidCheckError(Exception):
    """Raised when a configured check is invalid and cannot be run."""


def _require(condition: object, problem: str) -> None:
    if not condition:
        raise InvalidCheckError(problem)


def _find_hours_outside_light(hours: DataFrame, models: Catalog) -> DataFrame:
    return with_daylight(
        hours.select(*SPOT_HOUR_KEY, "timezone"), build_local_days(models.raw)
    ).filter("NOT is_surfable_light")


def _get_custom_check(model: str, name: str) -> Check:
    checks_by_name = {check.name: check for check in DECLARED_CHECKS.get(model, ())}
    if model == "hourly_fact":
        checks_by_name["outside_light"] = QueryCheck(
            "outside_light", _find_hours_outside_light
        )
    name = _CHECK_ALIASES.get(name, name)
    _require(name in checks_by_name, "unknown custom check")
    return checks_by_name[name]


def _build_check(rule: Row, models: Catalog) -> Check:
    """Build the check for a rule. Column names are validated against the model's schema before they are used in SQL."""
    _require(rule.model in MODELS, "unknown model")
    if rule.kind == "custom":
        return _get_custom_check(rule.model, rule.custom)
    _require(rule.kind in _CHECK_KINDS, "unknown kind")
    columns = list(dict.fromkeys(rule.columns or ()))
    schema = models[rule.model].schema
    _require(
        len(columns) == 1 or columns and rule.kind == "unique",
        "wrong number of columns",
    )
    _require(set(columns) <= set(schema.names), "unknown column")
    column = columns[0]
    match rule.kind:
        case "not_null":
            return not_null(column)[0]
        case "unique":
            return unique(*columns)
        case "relationships":
            _require(
                rule.parent in MODELS and column in models[rule.parent].columns,
                "unknown parent",
            )
            return relationship(column, rule.parent)
        case "accepted_values":
            values = [value for value in rule.accepted or () if value is not None]
            _require(values, "no accepted values")
            return QueryCheck(
                column,
                lambda df, _: df.filter(~col(column).cast("string").isin(values)),
            )
    _require(isinstance(schema[column].dataType, NumericType), "not a number column")
    return RowCheck(column, f"{column} {_NUMERIC_VIOLATION_CONDITIONS[rule.kind]}")


def _run_batch(
    rules: Iterable[Row], models: Catalog
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the declarations and failing rows of the valid rules, and the `problem` of each invalid rule."""
    suite, errors = defaultdict(list), []
    for rule_id, rule in rules:
        try:
            check = replace(_build_check(rule, models), name=rule_id)
        except InvalidCheckError as exc:
            errors.append(
                {"rule_id": rule_id, "status": "INVALID", "problem": str(exc)}
            )
        else:
            suite[rule.model].append(check)
    models.build(suite)
    invalid_rules = pa.Table.from_pylist(
        errors, pa.schema(dict.fromkeys(("rule_id", "status", "problem"), pa.string()))
    )
    return (
        build_declarations(models, suite)[0],
        find_failing_rows(models, suite),
        models.raw.spark.createDataFrame(invalid_rules),
    )


def listed_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the configured checks and report each as PASS, FAIL with its `violations`, or INVALID with its `problem`.

    Duplicate checks run only once, and an invalid entry does not block the others. Failing rows are
    stored under `checks/listed_checks`, with the result's `rule_id` as their check name.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rule_sql = """struct(model, check_kind AS kind, column_names AS columns, accepted, parent_model AS parent,
        IF(check_kind = 'custom', check_name, NULL) AS custom)"""
    check_list = with_columns(
        with_columns(raw.read(CHECK_LIST), rule=rule_sql), rule_id="md5(to_json(rule))"
    )
    models = Catalog(raw.deduplicated(), as_of)
    rules = check_list.select("rule_id", "rule").distinct().toLocalIterator()
    batch_results = [
        _run_batch(batch, models) for batch in batched(rules, CHECKS_PER_BATCH)
    ]
    declaration_dfs, (*earlier_failure_dfs, last_failure_df), invalid_dfs = zip(
        *batch_results or [_run_batch([], models)], strict=True
    )
    # The last batch's failing rows are written directly to the table, so a single batch needs no materialization.
    failures = union_all([*map(materialize, earlier_failure_dfs), last_failure_df])
    results = store_results(
        union_all(declaration_dfs), failures, warehouse, "listed_checks"
    )
    outcomes = union_all(
        [
            results.selectExpr("check_name AS rule_id", "status", "violations"),
            *invalid_dfs,
        ]
    )
    check_results = check_list.join(outcomes, "rule_id")
    return check_results.select(
        "check_id",
        "model",
        "check_name",
        "check_kind",
        "status",
        "violations",
        "problem",
        "rule_id",
    )
