"""Row-level data quality results: rule metrics, quarantined rows, warnings and cleaning losses."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import job
from civiclake.operators.expectations import (
    DROP,
    Expectation,
    measure,
    rejected_rows,
    violations,
)
from civiclake.operators.frames import quoted, union_all
from civiclake.operators.joins import lookup
from civiclake.plans.cleaning import (
    LOADED_AT,
    SCORE_SCALE,
    TEXT_MEASURES,
    clean_column,
    standardise,
)
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import MONITORING, SILVER, Lakehouse, table_name
from civiclake.plans.silver import write_silver
from civiclake.sources.feeds import (
    COURSES,
    FEEDS,
    INGEST_TS,
    MEASUREMENTS,
    SCORES,
    SOURCE_FILE,
    SURVEYS,
    Feed,
)
from civiclake.sources.tables import Table

_LOWEST, _HIGHEST = SCORE_SCALE

# Rules evaluated on raw rows. NaN compares greater than every number.
PLAUSIBILITY_RULES = {
    MEASUREMENTS: [
        Expectation.never(
            "verified_before_measured", "verified_date < measurement_date"
        ),
        Expectation.never("zero_target", "target_value = 0"),
        Expectation.never(
            "actual_not_finite", "abs(actual_value) >= double('Infinity')"
        ),
    ],
    SURVEYS: [
        Expectation.never(
            "score_out_of_range",
            " OR ".join(
                f"{score} NOT BETWEEN {_LOWEST} AND {_HIGHEST}" for score in SCORES
            ),
        ),
    ],
    COURSES: [
        Expectation.never("ends_before_start", "end_date < start_date"),
        Expectation.never("no_participants", "number_of_participants <= 0"),
        Expectation.never(
            "completed_over_participants", "number_completed > number_of_participants"
        ),
        Expectation.never("negative_cost", "cost_per_participant < 0"),
    ],
}

# Rules evaluated on cleaned and derived columns, for a stricter silver layer than the default.
STRICTER_RULES = {
    MEASUREMENTS: [
        Expectation("variance_plausible", "variance_pct_calc BETWEEN -100 AND 100")
    ],
    SURVEYS: [Expectation("recommendation_known", "would_recommend_flag IS NOT NULL")],
    COURSES: [
        Expectation(
            "completion_rate_in_range",
            "completion_rate IS NULL OR completion_rate BETWEEN 0 AND 1",
            DROP,
        ),
        Expectation("training_days_positive", "training_days >= 1", DROP),
    ],
}

# The columns in which cleaning can lose information.
_LOSSY_COLUMNS = {**TEXT_MEASURES, SURVEYS: ("would_recommend", *SCORES)}


@job
def dq_expectation_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the passed, failed and dropped rows for each rule of the silver tables.

    The counts are appended to the same metrics table that every refresh writes to.
    """
    data = Dataset(spark, data_dir)
    counts = {
        f: measure(standardise(f, data.raw(f)), data.lake.rules_of(f)) for f in FEEDS
    }
    return (
        Lakehouse(spark, out_dir)
        .record_rule_counts(counts)
        .drop("run_no", "recorded_at")
    )


@job
def dq_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows rejected by drop rules, with reason and lineage, for senders to fix.

    In a lakehouse, reruns are incremental and process only new loads.
    """
    data = Dataset(spark, data_dir)
    rules = {feed: data.lake.rules_of(feed) for feed in FEEDS}
    return (
        update_quarantine(Lakehouse(spark, out_dir), data, rules)
        .read()
        .drop("failed_rules")
    )


def update_quarantine(
    lake: Lakehouse, data: Dataset, rules: Mapping[Feed, Sequence[Expectation]]
) -> Table:
    """Update the quarantine table to contain exactly the raw rows that the rules drop.

    The update is incremental if the rules are unchanged and the raw tables have only had appends
    since the last run. Otherwise, including for unversioned plain tables, it is a full refresh.
    """
    table = lake.side_table(
        MONITORING,
        "quarantine",
        "Raw rows that a drop rule kept out of silver.",
        sparse=True,
    )
    progress = table.version().progress
    bronze = {feed: data.bronze_table(feed) for feed in rules}
    state = {
        "rules": {
            feed.name: list(map(asdict, feed_rules))
            for feed, feed_rules in rules.items()
        },
        "versions": {raw.path: raw.log.last_number() for raw in bronze.values() if raw},
    }

    def get_rejected(raw_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
        return union_all(
            _rejected_records(feed, raw_dfs[feed], rules[feed]) for feed in rules
        )

    if not all(bronze.values()):
        return table.replace(get_rejected({feed: data.raw(feed) for feed in rules}))
    latest = state["versions"]
    if (
        progress.get("rules") == state["rules"]
        and progress["versions"].keys() == latest.keys()
    ):
        pending = {
            path: range(progress["versions"][path] + 1, latest[path] + 1)
            for path in latest
        }
        if all(raw.only_grew(pending[raw.path]) for raw in bronze.values()):
            new_rows = {
                feed: raw.read_appended(pending[raw.path])
                for feed, raw in bronze.items()
            }
            return (
                table.append(get_rejected(new_rows), **state)
                if any(pending.values())
                else table
            )
    snapshots = {feed: raw.read(latest[raw.path]) for feed, raw in bronze.items()}
    return table.replace(get_rejected(snapshots), **state)


def _rejected_records(
    feed: Feed, raw_df: DataFrame, rules: Sequence[Expectation]
) -> DataFrame:
    with_record = raw_df.withColumn("_record", F.struct(*map(quoted, raw_df.columns)))
    return rejected_rows(
        standardise(feed, with_record, carried=["_record"]), rules
    ).select(
        F.lit(feed.name).alias("source_table"),
        "rule_name",
        "_record.entity_id",
        SOURCE_FILE,
        F.col(LOADED_AT).alias(INGEST_TS),
        F.to_json("_record", {"ignoreNullFields": "true"}).alias("record_json"),
        "failed_rules",
    )


@job
def dq_rule_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    added_rules: Mapping[Feed, Sequence[Expectation]] = STRICTER_RULES,
) -> DataFrame:
    """Build silver with additional quality rules, and reconcile it with its metrics and quarantine.

    For each table and rule, returns the checked and failed row counts, how many failed rows were
    kept or quarantined, and the table's totals. Every count is read back from a stored table.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse(spark, out_dir).set_rules(added_rules)
    rules = {feed: lake.rules_of(feed) for feed in FEEDS}
    for feed, staged in write_silver(
        lake, {feed: data.raw(feed) for feed in FEEDS}
    ).items():
        lake.table(SILVER, feed).replace(staged)
    metrics = lake.rule_counts.read_appended([lake.rule_counts.version().number])
    silver_counts = union_all(
        measure(lake.read(SILVER, feed), rules[feed]).selectExpr(
            f"'{table_name(SILVER, feed)}' AS table_name",
            f"'{feed.name}' AS source_table",
            "rule_name",
            "failed_rows AS failed_kept",
            "checked_rows AS kept_rows",
        )
        for feed in FEEDS
    )
    quarantine = update_quarantine(lake, data, rules).read()
    failures = quarantine.select(
        "source_table", F.explode("failed_rules").alias("rule_name")
    )
    rule_counts = failures.groupBy(*failures.columns).agg(
        F.count("*").alias("failed_quarantined")
    )
    table_counts = quarantine.groupBy("source_table").agg(
        F.count("*").alias("quarantined_rows")
    )
    report = lookup(metrics, silver_counts, ["table_name", "rule_name"])
    report = lookup(
        lookup(report, rule_counts, failures.columns), table_counts, ["source_table"]
    )
    return report.fillna(0).select(
        "table_name",
        "rule_name",
        "action",
        "checked_rows",
        "failed_rows",
        "failed_kept",
        "failed_quarantined",
        "kept_rows",
        "quarantined_rows",
    )


@job
def dq_plausibility_warnings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a warning for each implausible measurement, survey and course accepted into silver."""
    data = Dataset(spark, data_dir)
    warnings = union_all(
        violations(data.identified(feed), rules).selectExpr(
            f"'{feed.name}' AS source_table",
            f"{feed.key} AS record_id",
            "rule_name",
            "entity_id",
            SOURCE_FILE,
        )
        for feed, rules in PLAUSIBILITY_RULES.items()
    )
    table = Lakehouse(spark, out_dir).side_table(
        MONITORING,
        "plausibility_warnings",
        "Records that are unlikely to be right.",
        sparse=True,
    )
    return table.replace(warnings).read()


@job
def dq_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values that cleaning sets to null or clamps to the valid range."""
    data = Dataset(spark, data_dir)
    return union_all(
        _cleaning_losses(feed, data.identified(feed), columns)
        for feed, columns in _LOSSY_COLUMNS.items()
    )


def _cleaning_losses(
    feed: Feed, raw_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare raw values with the output of the actual cleaning rules."""
    stored_types = dict(raw_df.dtypes)

    def count_losses(name: str) -> Column:
        clamped_up, clamped_down = (
            f"count_if(clean_{name} {op} {name})" if name in SCORES else "0L"
            for op in "><"
        )
        return F.expr(f"""struct(
                '{feed.name}' AS source_table,
                '{name}' AS column_name,
                count(*) AS checked_rows,
                count(*) - count({name}) AS null_before,
                count({name}) - count(clean_{name}) AS made_null,
                {clamped_up} AS raised,
                {clamped_down} AS lowered
            )""")

    cleaned = {
        f"clean_{name}": clean_column(feed, name, stored_types[name])
        for name in columns
    }
    totals = raw_df.withColumns(cleaned).agg(
        F.array(*map(count_losses, columns)).alias("per_column")
    )
    return totals.select(F.inline("per_column"))
