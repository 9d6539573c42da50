"""Builder for small input tables. All sites, samples and measurements are synthetic test data."""

from __future__ import annotations

import itertools
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sitelabels.sources.schemas import RESULT_FIELDS, TABLES, get_schema

GROUPS = ("WATER", "VOLATILES", "AROMATICS", "FUELS", "METALS", "VAPORS", "SOILS")
METHOD = "M1"

Record = dict[str, object]


class Lab:
    """Buffers rows for every input table. Each `write` call flushes the buffered rows to new Parquet files."""

    def __init__(self, base_dir: Path) -> None:
        self.folder = base_dir
        self.rows: dict[str, list[Record]] = {table: [] for table in TABLES}
        self._ids = itertools.count(1)
        self._deliveries = itertools.count()
        self._analytes: set[str] = set()
        self.factor("mg/l", "ug/l", "1000")

    def add(self, table: str, **row: object) -> Record:
        self.rows[table].append(row)
        return row

    def factor(self, from_unit: str, to_unit: str, factor: str) -> None:
        self.add(
            "unit_factors", from_unit=from_unit, to_unit=to_unit, factor=Decimal(factor)
        )

    def analyte(
        self,
        cas_rn: str,
        name: str | None = None,
        alias: str | None = None,
        **fields: object,
    ) -> None:
        """Add an analyte to every method group in both fractions. The name defaults to `cas_rn`."""
        self._analytes.add(cas_rn)
        self.add("analytes", cas_rn=cas_rn, chemical_name=name or cas_rn, **fields)
        for group, fraction in itertools.product(GROUPS, "TD"):
            member = {
                "grp_name": group,
                "analytic_method": METHOD,
                "fraction": fraction,
                "cas_rn": cas_rn,
            }
            self.add("method_groups", **member, parameter_name=alias)

    def level(
        self,
        cas_rn: str,
        level: str | None,
        unit: str | None = "ug/l",
        level_set: str = "WATER-2021",
    ) -> None:
        self.add(
            "action_levels",
            action_level_code=level_set,
            param_code=cas_rn,
            action_level=level,
            unit=unit,
        )

    def place(
        self,
        location: str,
        x: object,
        y: object,
        coord_type: str = "PLANE-FT",
        facility: int = 1,
    ) -> None:
        point = {"coord_type_code": coord_type, "x_coord": str(x), "y_coord": str(y)}
        self.add("coordinates", facility_id=facility, sys_loc_code=location, **point)

    def sample(
        self,
        code: str | None = None,
        location: str | None = "MW-1",
        kind: str | None = "N",
        date: str | None = "2017-03-05",
        facility: int = 1,
        task: str | None = "Q1",
        depths: tuple[object, object] = (None, None),
        **fields: object,
    ) -> Record:
        sample_id = next(self._ids)
        start_depth, end_depth = (
            None if depth is None else Decimal(str(depth)) for depth in depths
        )
        return self.add(
            "samples",
            sample_id=sample_id,
            facility_id=facility,
            sys_sample_code=code or f"S-{sample_id}",
            sys_loc_code=location,
            task_code=task,
            sample_type_code=kind,
            sample_date=date and datetime.fromisoformat(date),
            start_depth=start_depth,
            end_depth=end_depth,
            **fields,
        )

    def result(
        self,
        sample: Record,
        cas_rn: str,
        text: str | None,
        flag: str | None = "Y",
        unit: str | None = "ug/l",
        fraction: str | None = "T",
        method: str | None = METHOD,
        **fields: object,
    ) -> Record:
        """Add a reportable, validated target result with its own row in the `tests` table."""
        if cas_rn not in self._analytes:
            self.analyte(cas_rn)
        test_keys = {"test_id": next(self._ids), "facility_id": sample["facility_id"]}
        self.add(
            "tests",
            **test_keys,
            sample_id=sample["sample_id"],
            analytic_method=method,
            fraction=fraction,
        )
        defaults = {
            "result_id": next(self._ids),
            "cas_rn": cas_rn,
            "result_text": text,
            "result_unit": unit,
            "detect_flag": flag,
            "reportable_result": "Yes",
            "result_type_code": "TRG",
            "validated_yn": "Y",
            "loaded_at": datetime(2017, 4, 1),
        }
        return self.add("results", **(test_keys | defaults | fields))

    def reading(
        self, sample: Record, cas_rn: str, text: str, **fields: object
    ) -> Record:
        """Add a result from its report notation, e.g. `<2` is a non-detect with a limit of 2."""
        return self.result(
            sample,
            cas_rn,
            text.removeprefix("<"),
            "N" if text.startswith("<") else "Y",
            **fields,
        )

    def series(self, cas_rn: str, *texts: str, location: str = "MW-1") -> list[Record]:
        """Add a time series with one reading per day, starting on 2020-01-01."""
        samples = (
            self.sample(location=location, date=f"2020-01-{day:02}")
            for day in range(1, len(texts) + 1)
        )
        return [
            self.reading(sample, cas_rn, text)
            for sample, text in zip(samples, texts, strict=True)
        ]

    def revise(
        self,
        result: Record,
        iso_timestamp: str,
        change_type: str = "put",
        **changes: object,
    ) -> Record:
        copied_fields = (
            RESULT_FIELDS
            if change_type.strip().lower() != "delete"
            else ("result_id", "facility_id")
        )
        timestamp = datetime.fromisoformat(iso_timestamp)
        metadata = dict(
            revision_id=next(self._ids),
            change_type=change_type,
            revised_at=timestamp,
            received_at=timestamp,
        )
        return self.add(
            "result_revisions",
            **({name: result.get(name) for name in copied_fields} | metadata | changes),
        )

    def point(
        self, location: str, x: object, y: object, ratio: object, facility: int = 1
    ) -> None:
        """Add a location with coordinates and one detect at the given ratio to its action level."""
        if "Tracer" not in self._analytes:
            self.level("Tracer", "1")
        self.place(location, x, y, facility=facility)
        self.result(
            self.sample(location=location, facility=facility), "Tracer", str(ratio)
        )

    def write(self) -> str:
        delivery_index = next(self._deliveries)
        for table, rows in self.rows.items():
            if rows or delivery_index == 0:
                table_dir = self.folder / f"{table}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                arrow_table = pa.Table.from_pylist(
                    rows, to_arrow_schema(get_schema(table))
                )
                pq.write_table(
                    arrow_table, table_dir / f"delivery-{delivery_index}.parquet"
                )
                self.rows[table] = []
        return str(self.folder)
