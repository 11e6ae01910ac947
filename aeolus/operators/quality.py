"""Declarative data-quality rules evaluated as one Spark aggregate per table.

A suite is a list of :class:`Rule`. :func:`run_suite` folds every value rule
of a suite into a single ``agg`` (one scan, partial aggregation on every
task) and unpacks the one result row into one row per rule with
``inline(array(struct(...)))``, so the results stay a DataFrame and never
pass through the driver. Schema rules are decided from the table schema at
planning time. Every rule is evaluated even when others fail, and a rule
on a missing column fails instead of raising.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.schemas import CHECK_RESULT

ALL_COLUMNS = "*"


@dataclass(frozen=True)
class Rule:
    """One expectation. ``kind`` selects the semantics, ``column`` its target."""

    kind: str
    column: str = ALL_COLUMNS
    low: float | None = None
    high: float | None = None
    columns: tuple[str, ...] = field(default_factory=tuple)
    values: tuple = ()

    @property
    def label(self) -> str:
        return ",".join(self.columns) if self.kind == "max_not_below_min" else self.column


def table_exists() -> Rule:
    """The table is present."""
    return Rule("table_exists")


def row_count_between(low: int, high: int) -> Rule:
    """The row count lies within ``low`` and ``high``, inclusive."""
    return Rule("row_count_between", low=low, high=high)


def min_row_count(low: int = 1) -> Rule:
    """The table has at least ``low`` rows."""
    return Rule("min_row_count", low=low)


def column_exists(column: str) -> Rule:
    """The column is present."""
    return Rule("column_exists", column)


def not_null(column: str) -> Rule:
    """No row is null in the column."""
    return Rule("not_null", column)


def between(column: str, low: float, high: float) -> Rule:
    """Inclusive bounds; nulls are skipped, NaN breaks the rule."""
    return Rule("between", column, low=low, high=high)


def in_set(column: str, values: list) -> Rule:
    """Every value is one of these; nulls are skipped."""
    return Rule("in_set", column, values=tuple(values))


def max_not_below_min(high_column: str, low_column: str) -> Rule:
    """A row passes only when both are numbers and the first is not below the second."""
    return Rule("max_not_below_min", columns=(high_column, low_column))


def exact_column_set(columns: list[str]) -> Rule:
    """The columns are exactly these, in any order."""
    return Rule("exact_column_set", columns=tuple(columns))


def column_absent(column: str) -> Rule:
    """The column is not present."""
    return Rule("column_absent", column)


def null_fraction_at_most(column: str, limit: float = 0.1) -> Rule:
    """At most ``limit`` of the rows are null; an empty table passes."""
    return Rule("null_fraction_at_most", column, high=limit)


@dataclass(frozen=True)
class Suite:
    """A named list of rules, evaluated together on one table."""

    name: str
    rules: tuple[Rule, ...]


def _numeric(c: str) -> Column:
    return F.col(c).cast("double")


def breaks(rule: Rule) -> Column | None:
    """Whether a row breaks a value rule; None for rules on the table or its schema."""
    if rule.kind in ("not_null", "null_fraction_at_most"):
        return F.col(rule.column).isNull()
    if rule.kind == "between":
        v = _numeric(rule.column)
        return v.isNotNull() & (F.isnan(v) | (v < F.lit(rule.low)) | (v > F.lit(rule.high)))
    if rule.kind == "in_set":
        return F.coalesce(~F.col(rule.column).isin(*rule.values), F.lit(False))
    if rule.kind == "max_not_below_min":
        a, b = (_numeric(c) for c in rule.columns)
        return ~F.coalesce(~F.isnan(a) & ~F.isnan(b) & (a >= b), F.lit(False))
    return None


def _violations(rule: Rule, present: set[str]) -> Column | None:
    """Count of breaking rows, as an aggregate; None when not countable."""
    broken = breaks(rule)
    if broken is None or not present.issuperset(rule.columns or [rule.column]):
        return None
    return F.count_if(broken)


def _outcome(rule: Rule, present: list[str], n: Column, bad: Column | None) -> tuple[Column, Column]:
    """(success, unexpected_count) of a rule given row count and violations."""
    cols = set(present)
    none = F.lit(None).cast("bigint")
    if rule.kind == "table_exists":
        return F.lit(True), none
    if rule.kind == "row_count_between":
        return n.between(F.lit(int(rule.low)), F.lit(int(rule.high))), none
    if rule.kind == "min_row_count":
        return n >= F.lit(int(rule.low)), none
    if rule.kind == "column_exists":
        return F.lit(rule.column in cols), none
    if rule.kind == "column_absent":
        return F.lit(rule.column not in cols), none
    if rule.kind == "exact_column_set":
        return F.lit(set(rule.columns) == cols), none
    if bad is None:
        return F.lit(False), none
    if rule.kind == "null_fraction_at_most":
        fraction = F.try_divide(bad.cast("double"), n.cast("double"))
        return F.coalesce(fraction <= F.lit(rule.high), F.lit(True)), bad
    return bad == F.lit(0), bad


def run_suite(df: DataFrame | None, suite: Suite, spark: SparkSession | None = None) -> DataFrame:
    """Evaluate every rule of ``suite`` on ``df`` in one scan.

    ``df`` None stands for a missing table: every rule fails, counts are null.
    """
    if df is None:
        if spark is None:
            raise ValueError("a session is needed to report on a missing table")
        rows = [(suite.name, r.kind, r.label, False, None, None) for r in suite.rules]
        return spark.createDataFrame(rows, CHECK_RESULT)
    present = df.columns
    violations = [_violations(r, set(present)) for r in suite.rules]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [v.alias(f"_v{i}") for i, v in enumerate(violations) if v is not None]
    stats = df.agg(*aggs)
    n = F.col("_n")
    results = []
    for i, (rule, v) in enumerate(zip(suite.rules, violations)):
        success, unexpected = _outcome(rule, present, n, None if v is None else F.col(f"_v{i}"))
        results.append(F.struct(
            F.lit(suite.name).alias("suite"), F.lit(rule.kind).alias("rule"),
            F.lit(rule.label).alias("column"), success.alias("success"),
            n.cast("bigint").alias("element_count"),
            unexpected.cast("bigint").alias("unexpected_count")))
    return stats.select(F.inline(F.array(*results)))


def summarize_results(results: DataFrame, layer_of_suite: dict[str, str]) -> DataFrame:
    """Passed, total, percentage and all-passed flag by suite, by layer, overall.

    The overall row counts layers, not rules: passed is the number of layers
    whose rules all passed, out of the layers known to ``layer_of_suite``.
    """
    mapping = F.create_map(*[F.lit(x) for kv in layer_of_suite.items() for x in kv])
    tagged = results.withColumn("_layer", mapping[F.col("suite")])

    def level(frame: DataFrame, name: str, key: Column) -> DataFrame:
        return (frame.groupBy(key.alias("name"))
                .agg(F.count_if("success").alias("passed"), F.count(F.lit(1)).alias("total"))
                .withColumn("level", F.lit(name)))

    suites = level(tagged, "suite", F.col("suite"))
    layers = level(tagged, "layer", F.col("_layer"))
    layer_count = len(set(layer_of_suite.values()))
    overall = (layers.agg(F.count_if(F.col("passed") == F.col("total")).alias("passed"))
               .select(F.lit("all").alias("name"), "passed",
                       F.lit(layer_count).cast("bigint").alias("total"),
                       F.lit("all").alias("level")))
    stacked = suites.unionByName(layers).unionByName(overall)
    pct = F.round(F.lit(100.0) * F.col("passed") / F.col("total"), 1)
    return stacked.select("level", "name", F.col("passed").cast("bigint"),
                          F.col("total").cast("bigint"), pct.alias("pass_pct"),
                          (F.col("passed") == F.col("total")).alias("all_passed"))


def gate(results: DataFrame, stop_on_failure: bool = False) -> DataFrame:
    """One row: whether every rule passed, how many failed, whether to halt."""
    passed = F.coalesce(F.bool_and("success"), F.lit(True))
    return (results.agg(passed.alias("passed"), F.count_if(~F.col("success")).alias("failed_rules"))
            .withColumn("halted", ~F.col("passed") & F.lit(stop_on_failure)))
