"""Run config-driven comparisons of two exports, each with its own key and value columns."""

import logging

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, count_if

from tieout.functions.cells import CHANGE_TYPES
from tieout.operators.diff import diff
from tieout.operators.exports import with_nulls
from tieout.session import map_concurrently
from tieout.sources import filesystem
from tieout.sources.csv_files import write_csv_folder
from tieout.sources.tables import small_table
from tieout.validation import InvalidComparison, check_columns

_log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "spec_id bigint, problem string, new_cells bigint, missed_cells bigint, changed_cells bigint"


def run_comparisons(
    specs: DataFrame, old: DataFrame, new: DataFrame, result_path: str
) -> DataFrame:
    """Write a cell-level CSV diff report to ``<result_path>/spec_id=<id>`` for every valid spec.

    ``specs`` is a config table with ``spec_id``, ``key_columns`` and ``value_columns``; each row
    launches a Spark job. Returns one row per spec with either its validation error in ``problem``
    or its change counts. A rerun overwrites the reports. If a spec has become invalid, its stale
    report is moved to ``<result_path>/_retired`` so it is not mistaken for current output.
    """
    spark = specs.sparkSession
    old, new = with_nulls(old), with_nulls(new)

    def run_spec(spec: Row) -> tuple:
        report_dir = filesystem.join_path(result_path, f"spec_id={spec.spec_id}")
        try:
            check_columns(
                spec.key_columns, spec.value_columns, old.columns, new.columns
            )
        except InvalidComparison as error:
            _log.info("comparison %s is refused: %s", spec.spec_id, error)
            if filesystem.is_folder(spark, report_dir):
                archive_root = filesystem.join_path(result_path, "_retired")
                archive_dir = filesystem.make_folder(
                    spark, archive_root, f"spec-{spec.spec_id}"
                )
                filesystem.move(
                    spark, report_dir, filesystem.join_path(archive_dir, "report")
                )
            return spec.spec_id, error.problem, None, None, None
        report = diff(
            old, new, spec.key_columns, spec.value_columns, layout="type_first"
        )
        observation = Observation()
        counts = [count_if(col("type") == label).alias(label) for label in CHANGE_TYPES]
        write_csv_folder(report.observe(observation, *counts), report_dir)
        return spec.spec_id, None, *(observation.get[label] for label in CHANGE_TYPES)

    return small_table(
        spark, map_concurrently(spark, run_spec, specs.collect()), _OUTCOME_SCHEMA
    )
