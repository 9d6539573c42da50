"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ColumnKind:
    """The logical type of a column. Codes and units are normalized on read; other text is left unchanged."""

    name: str
    data_type: DataType


ID = ColumnKind("id", LongType())
CODE = ColumnKind("code", StringType())
UNIT = ColumnKind("unit", StringType())
TEXT = ColumnKind("text", StringType())
TIME = ColumnKind("time", TimestampNTZType())
DEPTH = ColumnKind("depth", DecimalType(9, 2))
WEIGHT = ColumnKind("weight", DecimalType(9, 4))
FACTOR = ColumnKind("factor", DecimalType(19, 9))

# Fields the laboratory reports for each result. A revision replaces these fields.
RESULT_FIELDS = {
    "result_id": ID,
    "facility_id": ID,
    "test_id": ID,
    "cas_rn": CODE,
    "result_text": TEXT,
    "result_unit": UNIT,
    "detect_flag": CODE,
    "reportable_result": CODE,
    "result_type_code": CODE,
    "validated_yn": CODE,
    "reporting_qualifier": TEXT,
    "interpreted_qualifiers": TEXT,
}

TABLES: dict[str, dict[str, ColumnKind]] = {
    "results": {**RESULT_FIELDS, "loaded_at": TIME},
    "result_revisions": {
        "revision_id": ID,
        "change_type": CODE,
        **RESULT_FIELDS,
        "reason": TEXT,
        "revised_at": TIME,
        "received_at": TIME,
    },
    "tests": {
        "test_id": ID,
        "facility_id": ID,
        "sample_id": ID,
        "analytic_method": CODE,
        "fraction": CODE,
    },
    "samples": {
        "sample_id": ID,
        "facility_id": ID,
        "sys_sample_code": CODE,
        "sys_loc_code": CODE,
        "task_code": CODE,
        "sample_type_code": CODE,
        "parent_sample_code": CODE,
        "matrix_code": CODE,
        "sample_date": TIME,
        "start_depth": DEPTH,
        "end_depth": DEPTH,
        "depth_unit": UNIT,
    },
    "locations": {
        "facility_id": ID,
        "sys_loc_code": CODE,
        "loc_name": TEXT,
        "subfacility_code": CODE,
    },
    "coordinates": {
        "facility_id": ID,
        "sys_loc_code": CODE,
        "coord_type_code": CODE,
        "x_coord": TEXT,
        "y_coord": TEXT,
    },
    "subfacilities": {
        "facility_id": ID,
        "subfacility_code": CODE,
        "subfacility_name": TEXT,
    },
    "analytes": {"cas_rn": CODE, "chemical_name": TEXT, "equivalence_factor": WEIGHT},
    "method_groups": {
        "grp_name": CODE,
        "analytic_method": CODE,
        "fraction": CODE,
        "cas_rn": CODE,
        "parameter_name": TEXT,
    },
    "action_levels": {
        "action_level_code": CODE,
        "param_code": CODE,
        "action_level": TEXT,
        "unit": UNIT,
    },
    "unit_factors": {"from_unit": UNIT, "to_unit": UNIT, "factor": FACTOR},
    "report_requests": {
        "request_id": ID,
        "report_kind": CODE,
        "facility_id": ID,
        "task_codes": TEXT,
        "grp_name": CODE,
        "chemical_names": TEXT,
        "coord_type_code": CODE,
        "units": UNIT,
        "action_level_code": CODE,
        "t_or_d": CODE,
        "show_unvalidated_yn": CODE,
        "show_detects_only": CODE,
    },
}


class SchemaError(ValueError):
    """Raised when a table's files do not match its declared schema."""


def get_schema(table: str) -> StructType:
    return StructType(
        [StructField(name, kind.data_type) for name, kind in TABLES[table].items()]
    )


def get_columns_by_kind(table: str, *kinds: ColumnKind) -> list[str]:
    """Return the names of the table's columns of the given kinds."""
    return [name for name, kind in TABLES[table].items() if kind in kinds]


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing every declared column that is missing or has the wrong type."""
    # A session setting determines whether Spark infers TIMESTAMP or TIMESTAMP_NTZ; both read as the declared type.
    actual_types = {
        field.name.lower(): (
            TIME.data_type
            if field.dataType.typeName() == "timestamp"
            else field.dataType
        )
        for field in actual_schema
    }
    errors = []
    for name, kind in TABLES[table].items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] != kind.data_type:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {kind.data_type.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"Table {table} does not match its declared schema: {'; '.join(errors)}"
        )
