"""Select the samples, tasks, analytes and results to include in a report."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.functions.codes import split_codes
from sitelabels.keys import MEMBER_KEYS
from sitelabels.spec import ReportableTest

# Primary samples and field duplicates, as opposed to blanks and spikes.
FIELD_SAMPLE_TYPES = ("N", "FD")


def filter_by_codes(df: DataFrame, column: str, codes: Iterable[str]) -> DataFrame:
    """Keep rows where `column` is one of `codes`."""
    return df.filter(F.col(column).isin(list(codes)))


def explode_code_list(df: DataFrame, list_col: str, output_col: str) -> DataFrame:
    """Explode a pipe-delimited column into one row per distinct code. Null or empty lists produce no rows."""
    return df.withColumn(output_col, F.explode(split_codes(list_col)))


def is_field_sample() -> Column:
    return F.col("sample_type_code").isin(*FIELD_SAMPLE_TYPES)


def is_reportable(match_mode: ReportableTest | None) -> Column:
    """Return whether a result is marked as reportable. The value "Y" matches only in prefix mode."""
    return F.expr(
        "reportable_result LIKE 'Y%'"
        if match_mode == "prefix"
        else "reportable_result = 'YES'"
    )


def is_target() -> Column:
    """Return whether a result is a target analyte, not a surrogate, spike or tentative identification."""
    return F.expr("result_type_code = 'TRG'")


def is_validated() -> Column:
    """Return whether a result has passed validation. Never null."""
    return F.expr("validated_yn <=> 'Y'")


def in_tasks(task_codes: Iterable[str] | None) -> Column:
    """Return whether a sample belongs to a listed sampling event, or to any if None. Null tasks never match."""
    return (
        F.isnotnull("task_code")
        if task_codes is None
        else F.col("task_code").isin(list(task_codes))
    )


def filter_sample_types(
    df: DataFrame, sample_types: Iterable[str] = FIELD_SAMPLE_TYPES
) -> DataFrame:
    return filter_by_codes(df, "sample_type_code", sample_types)


def filter_reportable(
    df: DataFrame, match_mode: ReportableTest | None = "exact"
) -> DataFrame:
    return df.filter(is_reportable(match_mode))


def filter_target_results(df: DataFrame) -> DataFrame:
    return df.filter(is_target())


def filter_detect_mode(
    df: DataFrame, detect_flags: Iterable[str] = ("Y", "N")
) -> DataFrame:
    """Keep detects (Y), non-detects (N) or both. Rows with a null flag are always dropped."""
    return filter_by_codes(df, "detect_flag", detect_flags)


def filter_fraction(df: DataFrame, fraction: Column) -> DataFrame:
    """Keep total results where `fraction` is T, and dissolved results for any other value, including null."""
    return df.filter(
        F.col("match_fraction") == F.when(fraction == "T", "T").otherwise("D")
    )


def filter_validated(df: DataFrame) -> DataFrame:
    return df.filter(is_validated())


def filter_tasks(df: DataFrame, task_codes: Iterable[str] | None) -> DataFrame:
    return df.filter(in_tasks(task_codes))


def select_tasks(
    samples: DataFrame, task_codes: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per facility and requested task found in `samples`, with its `sample_count`."""
    return (
        filter_tasks(samples, task_codes)
        .groupBy("facility_id", "task_code")
        .agg(F.count("*").alias("sample_count"))
    )


def assign_task_ids(tasks: DataFrame, within: str = "facility_id") -> DataFrame:
    """Number distinct tasks from 1 in code order. Window partitions stay small, with one row per sampling event."""
    return tasks.withColumn(
        "task_id", F.row_number().over(Window.partitionBy(within).orderBy("task_code"))
    )


def join_tasks(df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Keep rows that match `tasks` and add the task columns, except `sample_count`."""
    return df.join(tasks.drop("sample_count"), ["facility_id", "task_code"])


def add_member_display_names(groups: DataFrame, analytes: DataFrame) -> DataFrame:
    """Add each member's `display_name` from the group's `parameter_name`, falling back to `chemical_name`."""
    joined = groups.join(analytes.select("cas_rn", "chemical_name"), "cas_rn", "left")
    return joined.withColumn(
        "display_name", F.rtrim(F.coalesce("parameter_name", "chemical_name"))
    ).drop("parameter_name", "chemical_name")


def get_method_group_members(
    groups: DataFrame,
    analytes: DataFrame,
    group_name: str,
    chemicals: Iterable[str] | None = None,
) -> DataFrame:
    """Return a method group's members, optionally filtered by uppercase display name. May contain duplicates."""
    members = groups.filter(F.col("grp_name") == group_name).withColumnRenamed(
        "fraction", "match_fraction"
    )
    if chemicals is None:
        return members
    selected_members = add_member_display_names(members, analytes).filter(
        F.upper("display_name").isin(list(chemicals))
    )
    return members.join(selected_members, MEMBER_KEYS, "left_semi")


def join_method_group(
    df: DataFrame, members: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep results that match a group member. The semi join prevents duplicate members from duplicating rows."""
    return df.join(members, [*scope_keys, *MEMBER_KEYS], "left_semi")


def join_display_names(
    df: DataFrame, display_names: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the method group's `display_name` for each result. `display_names` must have one row per member."""
    return df.join(
        display_names.select(*scope_keys, *MEMBER_KEYS, "display_name"),
        [*scope_keys, *MEMBER_KEYS],
    )
