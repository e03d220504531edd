"""Incremental daily totals per plant that include late rows without double-counting duplicates."""

from pyspark.sql import DataFrame

from lotstar.operators.cleansing import clean_extract
from lotstar.operators.dedup import deduplicate
from lotstar.operators.joins import prefilter_by_keys
from lotstar.operators.name_rules import NameRules
from lotstar.operators.reshape import sum_columns
from lotstar.schema import (
    GRAIN,
    MEASURE_TYPES,
    MEASURES,
    RESOURCES,
    STAGED_CLEAN,
    Table,
)
from lotstar.sources.scratch import materialize
from lotstar.sources.warehouse import Load, Warehouse
from lotstar.streaming.sink import MicroBatchLoadJob, merge_into

INPUT_COLUMNS = (*GRAIN, *MEASURES, "received_at")

_TOTAL_TYPES = {
    "units_produced": "bigint",
    "units_rejected": "bigint",
    **dict.fromkeys(RESOURCES, "decimal(28,6)"),
}
_REPORT_FIELD_TYPES = {"received_at": "timestamp_ntz", **MEASURE_TYPES}

DAILY_TOTALS = Table(
    "daily_plant_totals",
    {
        "plant_name": "string",
        "production_date": "date",
        "reports": "bigint",
        **_TOTAL_TYPES,
    },
    primary_key=("plant_name", "production_date"),
    month_from="production_date",
)
# Append-only log of every report applied to the totals, with the deltas that it contributed.
LEDGER = Table(
    "daily_plant_ledger",
    {
        **{column: STAGED_CLEAN.types[column] for column in GRAIN},
        "report": f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in _REPORT_FIELD_TYPES.items())}>",
        "reports": "bigint",
        **{column: MEASURE_TYPES[column] for column in _TOTAL_TYPES},
    },
    month_from="production_date",
)


def maintain_daily_totals(
    raw: DataFrame, warehouse: Warehouse, rules: NameRules
) -> MicroBatchLoadJob:
    """Maintain daily totals using only the earliest report for each grain key.

    If an earlier report is processed after a later one, it supersedes that report and only the delta is applied.
    """

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        reports_df = clean_extract(batch_df, rules).selectExpr(
            *GRAIN, f"struct({', '.join(_REPORT_FIELD_TYPES)}) AS report"
        )
        earliest_df = materialize(deduplicate(reports_df, GRAIN))
        load.touch(earliest_df, LEDGER)
        deltas_df = load.append(
            LEDGER, _compute_ledger_deltas(earliest_df, load.touched(LEDGER))
        )
        merge_into(
            load,
            DAILY_TOTALS,
            _aggregate_daily_totals(deltas_df),
            _aggregate_daily_totals,
        )

    return MicroBatchLoadJob(
        "maintain_daily_totals", raw.select(*INPUT_COLUMNS), warehouse, write_batch
    )


def _compute_ledger_deltas(reports_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    current_reports_df = deduplicate(
        prefilter_by_keys(
            ledger_df.selectExpr(*GRAIN, "report AS counted"), reports_df, GRAIN
        ),
        GRAIN,
    )
    delta_exprs = (
        f"report.{column} - nvl(counted.{column}, 0) AS {column}"
        for column in _TOTAL_TYPES
    )
    return (
        reports_df.join(current_reports_df, list(GRAIN), "left")
        .filter("counted IS NULL OR report < counted")
        .selectExpr(
            *GRAIN, "report", "if(counted IS NULL, 1, 0) AS reports", *delta_exprs
        )
    )


def _aggregate_daily_totals(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*DAILY_TOTALS.primary_key).agg(
        *sum_columns(*DAILY_TOTALS.attributes)
    )
