"""Declare and run data quality checks, and store their results. Checks never remove rows.

When a model is being written, its row checks are evaluated by the write tasks. For any other
model, all row checks share a single scan.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from swellhouse.operators.frames import create_empty_df, union_all
from swellhouse.operators.keyed import find_duplicate_keys
from swellhouse.plans.catalog import Catalog
from swellhouse.session import run_concurrently
from swellhouse.storage.scratch import materialize
from swellhouse.storage.warehouse import Step, Warehouse

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 3

_MAX_CONCURRENT_QUERIES = 16
_TO_JSON_SQL = "to_json(struct({}), map('ignoreNullFields', 'false'))"
_FAILURE_SCHEMA = "model STRING, check_name STRING, failing_row STRING"
_DECLARATION_SCHEMA = pa.schema(
    dict.fromkeys(("model", "check_name", "check_kind"), pa.string())
    | {"observed": pa.int64(), "observed_sample": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class RowCheck:
    """A row-level check, defined by a SQL predicate that is true for failing rows."""

    name: str
    violated: str
    kind: str = "custom"


@dataclass(frozen=True)
class QueryCheck:
    """A check across rows or models, defined by a function that takes the model and catalog and returns violations."""

    name: str
    violations: Callable[[DataFrame, Catalog], DataFrame]
    kind: str = "custom"


type Check = RowCheck | QueryCheck
type Suite = Mapping[str, Sequence[Check]]


def not_null(*columns: str) -> list[Check]:
    return [
        RowCheck(f"{column}_not_null", f"{column} IS NULL", "not_null")
        for column in columns
    ]


def accepted_values(column: str, values: Iterable[str]) -> Check:
    values_sql = ", ".join(map(repr, values))
    return RowCheck(
        f"{column}_accepted", f"{column} NOT IN ({values_sql})", "accepted_values"
    )


def valid_angle(column: str) -> Check:
    return RowCheck(f"{column}_valid_angle", impossible(column), "valid_angle")


def build_range_checks(*columns: str) -> list[Check]:
    return [
        RowCheck(f"{column}_possible", impossible(column), "range")
        for column in columns
    ]


def impossible(column: str) -> str:
    """Return a SQL predicate for an out-of-range direction, height or period, based on the column's unit suffix."""
    conditions_by_unit = {"deg": "NOT BETWEEN 0 AND 360", "m": "< 0", "s": "<= 0"}
    return f"{column} {conditions_by_unit[column.rpartition('_')[2]]}"


def unique(*columns: str) -> Check:
    """Build a uniqueness check with one violation per duplicate key. Keys containing nulls are left to `not_null`."""
    return QueryCheck(
        f"{'_'.join(columns)}_unique",
        lambda df, _: find_duplicate_keys(df.dropna(subset=columns), columns),
        "unique",
    )


def relationship(column: str, parent: str) -> Check:
    """Build a referential integrity check with one violation per row whose non-null `column` is not in `parent`."""

    def find_orphans(df: DataFrame, models: Catalog) -> DataFrame:
        # Missing keys are few even when the parent is large, so joining on them avoids shuffling full rows.
        keys = df.select(column).dropna().distinct()
        missing_keys = materialize(
            keys.join(models[parent].select(column), column, "left_anti")
        )
        return df.join(missing_keys, column, "left_semi")

    return QueryCheck(f"{column}_in_{parent}", find_orphans, "relationship")


def _sample_failures_sql(predicate: str = "true") -> str:
    """Return a SQL aggregate that samples `failing_row` by taking the minimum of each of `SAMPLE_ROWS` hash buckets.

    The aggregation buffer is no larger than the result, and the sample is independent of row order.
    """
    bucket_filters = (
        f"pmod(hash(failing_row), {SAMPLE_ROWS}) = {bucket}"
        for bucket in range(SAMPLE_ROWS)
    )
    return f"array_compact(array({', '.join(f'min(IF(({predicate}) AND {in_bucket}, failing_row, NULL))' for in_bucket in bucket_filters)}))"


def _filter_row_checks(checks: Iterable[Check]) -> list[RowCheck]:
    return [check for check in checks if isinstance(check, RowCheck)]


def _any_violated_sql(checks: Sequence[RowCheck]) -> str:
    return f"array_contains(array({', '.join(f'({check.violated})' for check in checks)}), true)"


def observe_row_checks(models: Catalog, model: str, checks: Sequence[Check]) -> Step:
    """Return a write step that evaluates the model's row checks as observed metrics for `run_checks`."""

    def attach_observation(df: DataFrame) -> DataFrame:
        if not (row_checks := _filter_row_checks(checks)):
            return df
        row_json_sql = _TO_JSON_SQL.format(
            ", ".join(name for name in df.columns if not name.startswith("_"))
        )
        metrics = (
            expr(
                f"struct(count_if({check.violated}), {_sample_failures_sql(check.violated)})"
            ).alias(check.name)
            for check in row_checks
        )
        models.observations[model] = Observation()
        flagged = df.withColumn(
            "failing_row",
            expr(f"IF({_any_violated_sql(row_checks)}, {row_json_sql}, NULL)"),
        )
        return flagged.observe(models.observations[model], *metrics).drop("failing_row")

    return attach_observation


def find_failing_rows(models: Catalog, suite: Suite) -> DataFrame:
    """Return one row per violation, with `model`, `check_name` and the `failing_row` as JSON."""
    failure_dfs = [create_empty_df(models.raw.spark, _FAILURE_SCHEMA)]
    queries = []
    for model, checks in suite.items():
        df = models[model]
        if row_checks := _filter_row_checks(checks):
            failed_names_sql = ", ".join(
                f"IF({check.violated}, '{check.name}', NULL)" for check in row_checks
            )
            violations = df.filter(_any_violated_sql(row_checks))
            failure_dfs.append(
                _format_violations(
                    violations,
                    model,
                    f"explode(array_compact(array({failed_names_sql})))",
                )
            )
        queries += [
            partial(_run_query_check, check, model, models)
            for check in checks
            if isinstance(check, QueryCheck)
        ]
    for batch in batched(queries, _MAX_CONCURRENT_QUERIES):
        failure_dfs += run_concurrently(models.raw.spark, *batch)
    return union_all(failure_dfs)


def _run_query_check(check: QueryCheck, model: str, models: Catalog) -> DataFrame:
    return _format_violations(
        check.violations(models[model], models), model, f"'{check.name}'"
    )


def _format_violations(
    violations: DataFrame, model: str, check_name_sql: str
) -> DataFrame:
    return violations.selectExpr(
        f"'{model}' AS model",
        f"{check_name_sql} AS check_name",
        f"{_TO_JSON_SQL.format('*')} AS failing_row",
    )


def build_declarations(models: Catalog, suite: Suite) -> tuple[DataFrame, Suite]:
    """Return one row per check, with any metrics observed during its model's write, and the suite of pending checks."""
    rows, pending = [], {}
    for model, checks in suite.items():
        observed = (
            models.observations[model].get if model in models.observations else {}
        )
        pending[model] = [check for check in checks if check.name not in observed]
        rows += [
            (model, check.name, check.kind, *observed.get(check.name, (0, None)))
            for check in checks
        ]
    arrow_table = pa.Table.from_pylist(
        [dict(zip(_DECLARATION_SCHEMA.names, row, strict=True)) for row in rows],
        _DECLARATION_SCHEMA,
    )
    return models.raw.spark.createDataFrame(arrow_table), pending


def store_results(
    declarations: DataFrame, failures: DataFrame, warehouse: Warehouse, job: str
) -> DataFrame:
    """Store failing rows and one result per declared check under `checks/<job>`, and return the results."""
    failures = warehouse.table(f"checks/{job}/failures").replace(failures)
    grouped = union_all([declarations, failures]).groupBy("model", "check_name")
    results = grouped.agg(
        # collect_set makes Spark use hash aggregation for the strings. Otherwise it would sort all failing rows.
        expr("array_max(collect_set(check_kind)) AS check_kind"),
        expr("sum(observed) + count(failing_row) AS violations"),
        expr("IF(violations = 0, 'PASS', 'FAIL') AS status"),
        expr(f"coalesce(max(observed_sample), {_sample_failures_sql()}) AS sample"),
    )
    stored_results = warehouse.table(f"checks/{job}/results").replace(results)
    failure_counts = (
        stored_results.filter("status = 'FAIL'")
        .groupBy("model")
        .agg(count("*"), F.sum("violations"))
    )
    for model, check_count, violation_count in failure_counts.collect():
        logger.warning(
            "%s: %d checks failed with %d violations; see checks/%s",
            model,
            check_count,
            violation_count,
            job,
        )
    return stored_results


def run_checks(
    models: Catalog, suite: Suite, warehouse: Warehouse, job: str
) -> DataFrame:
    """Run a check suite, store its output under `checks/<job>`, and return the results.

    There is one result per check, with its number of `violations`, the `status` PASS or FAIL, and a
    small `sample` of its failing rows. All failing rows are stored too, except for checks that
    were evaluated during a write, because their model is not scanned again.
    """
    declarations, pending = build_declarations(models, suite)
    return store_results(
        declarations, find_failing_rows(models, pending), warehouse, job
    )
