"""Generate random tables from small value domains so that ties, boundary values and invalid rows are common.

All data here, including the malformed numbers, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.lab import GROUPS, Lab, Record

_ANALYTES = {
    "X6399-60-1": "Orvanium  ",
    "X7012-97-8": "orvanium",
    "C-3": "β-Long, name (with) 𝛼 more",
    "C-4": "Éthene",
    "C-5": "1,4-Z",
}
_NUMBERS = [
    "1",
    "1.0",
    "1",
    "1.2",
    "5",
    "0.85",
    "1.15",
    "100",
    "0.01",
    "1.005",
    "1005",
    " 12.5 ",
    "0",
    "-0.5",
]
_RARE_NUMBERS = ["001234.50", "-1234567.8", "0.00000001"]
_INVALID_NUMBERS = [
    "n/a",
    "<0.5",
    "1,200",
    "1e3",
    "+1",
    ".5",
    "5.",
    "1\n",
    "",
    "  ",
    None,
]
_UNITS = ["ug/l"] * 12 + [
    "mg/l",
    "mg/l",
    "µg/l",
    "ug/kg",
    "ug/kg",
    "mg/kg",
    "ug/m3",
    "ppm",
    "g/m3",
    "%",
    "ppbv",
    None,
]
_LOCATIONS = [
    "MW-1",
    "MW-1",
    "MW-1",
    "MW-2",
    "MW-10",
    " MW-1",
    "PUITS-É",
    "B-1",
    "B-2",
    "B-3",
    "B-4",
    "B-5",
]
_OFFSETS = [
    "-240",
    "-150",
    "-90",
    "0",
    "0",
    "30",
    "90",
    "120",
    "150",
    "150.00000001",
    "240",
    "250",
    "n/a",
]
_DAYS = [0, 0, 1, 89, 90, 200, 364, 365, 366, 730, 731, 1100, 1500]
_DEPTHS = [None, 0, 2.5, 5, 5, 10, 20]
_START_TIME = datetime(2019, 1, 1)


def build_edge_case_lab(data_dir: Path, seed: int) -> Lab:
    lab, rng = Lab(data_dir), random.Random(seed)
    _add_lookup_tables(lab, rng)
    for facility_id in (1, 2, 3):
        _add_locations(lab, rng, facility_id)
        for sample_number in range(110):
            sample = _add_sample(lab, rng, facility_id, sample_number)
            for _ in range(rng.choice([0, 1, 2, 6, 12, 18])):
                _add_result(lab, rng, sample)
    for day in _DAYS:
        time_series_sample = lab.sample(
            location="B-1", date=(_START_TIME + timedelta(days=day)).isoformat()
        )
        for _ in range(40):
            _add_result(lab, rng, time_series_sample)
    _add_requests(lab, rng)
    return lab


def _random_code_variant(rng: random.Random, *codes: str | None) -> str | None:
    code = rng.choice(codes)
    return code and rng.choice([code, code, code.lower(), code + "  "])


def _add_lookup_tables(lab: Lab, rng: random.Random) -> None:
    conversions = [
        ("µg/l", "UG/L ", "1"),
        ("ug/l", "ug/l", "1"),
        ("ug/l", "mg/l", "0.001"),
        ("PPM", "mg/l", "1"),
    ]
    for conversion in [
        *conversions,
        ("ppm", "µg/l", "999"),
        ("g/m3", "ppm", "1"),
        ("mg/kg", "ug/kg", "1000"),
    ]:
        lab.factor(*conversion)
    for cas_rn, name in _ANALYTES.items():
        factor = rng.choice([None, Decimal("0.1"), Decimal(1)])
        lab.analyte(
            cas_rn,
            name,
            alias=rng.choice([None, f"{cas_rn[::-1]} "]),
            equivalence_factor=factor,
        )
        for level_set in ("WATER-2021", "water-2016 "):
            lab.level(
                cas_rn.lower(),
                *rng.choice([("1", "ug/l"), ("5", "UG/L "), ("1.005", "mg/l")]),
                level_set,
            )
        for level_set, unit in (
            ("SOIL-2019", "ug/kg"),
            ("VAPOR-2020", "ug/m3"),
            ("ODD", "ug/l"),
        ):
            level = rng.choice(["1", "1", "0", "n/a", None])
            lab.level(cas_rn, level, rng.choice([unit, unit, "ppm", None]), level_set)
    for group in GROUPS:
        for cas_rn, fraction in (
            ("C-3", "T"),
            ("C-3", "T"),
            ("C-4", "t "),
            ("C-5", "N"),
            ("UNLISTED", "T"),
        ):
            lab.add(
                "method_groups",
                grp_name=group.lower(),
                analytic_method="m2 ",
                fraction=fraction,
                cas_rn=cas_rn,
            )


def _add_locations(lab: Lab, rng: random.Random, facility_id: int) -> None:
    lab.add(
        "subfacilities",
        facility_id=facility_id,
        subfacility_code="north ",
        subfacility_name=f"North {facility_id}  ",
    )
    for location in sorted(set(_LOCATIONS)):
        name = rng.choice(
            [None, "Well ", "Puits à côté de l'ancien réservoir numéro 𝟚"]
        )
        if rng.random() < 0.9:
            subfacility_code = _random_code_variant(rng, "NORTH", "NOWHERE", None)
            lab.add(
                "locations",
                facility_id=facility_id,
                sys_loc_code=location,
                loc_name=name,
                subfacility_code=subfacility_code,
            )
        for coord_type in ("PLANE-FT", "LEGACY-FT"):
            if rng.random() < 0.9:
                lab.place(
                    _random_code_variant(rng, location),
                    *rng.choices(_OFFSETS, k=2),
                    _random_code_variant(rng, coord_type),
                    facility_id,
                )


def _add_sample(
    lab: Lab, rng: random.Random, facility_id: int, sample_number: int
) -> Record:
    sampled_at = _START_TIME + timedelta(
        days=rng.choice(_DAYS), minutes=rng.choice([0, 600, 1439])
    )
    return lab.sample(
        _random_code_variant(rng, f"S-{sample_number}"),
        _random_code_variant(rng, *_LOCATIONS, f"LONE-{sample_number}", None),
        _random_code_variant(rng, *["N"] * 8, "FD", "FD", "FD", "TB", "EB", "MS", None),
        sampled_at.isoformat() if rng.random() < 0.95 else None,
        facility_id,
        _random_code_variant(rng, "Q1", "Q1", "Q1", "Q2", "Q2", "Q,10", "ÉTÉ", None),
        tuple(rng.choices(_DEPTHS, k=2)),
        parent_sample_code=_random_code_variant(rng, f"S-{rng.randrange(110)}"),
        matrix_code=_random_code_variant(rng, "WG", None),
        depth_unit=rng.choice(["ft", "ft", "FT ", "m", None]),
    )


def _add_result(lab: Lab, rng: random.Random, sample: Record) -> None:
    loaded_at = _START_TIME + timedelta(days=rng.choice(_DAYS), hours=12)
    result = lab.result(
        sample,
        rng.choice(list(_ANALYTES)),
        rng.choice(
            _NUMBERS if rng.random() < 0.9 else _RARE_NUMBERS + _INVALID_NUMBERS
        ),
        _random_code_variant(rng, *["Y"] * 7, *["N"] * 5, "TR", None),
        _random_code_variant(rng, *_UNITS),
        _random_code_variant(rng, *["T"] * 6, "N", "D", "D", "D", None),
        _random_code_variant(rng, *["M1"] * 12, "M2", "M2", "M3", None),
        reportable_result=_random_code_variant(rng, *["Yes"] * 20, "Y", "No", None),
        result_type_code=_random_code_variant(rng, *["TRG"] * 30, "SUR", None),
        validated_yn=_random_code_variant(rng, "Y", "Y", "N", None),
        reporting_qualifier=rng.choice([None, None, "U", "J+", " j- ", "+", " ", ""]),
        interpreted_qualifiers=rng.choice([None, None, "J+", " B ", ""]),
        loaded_at=loaded_at,
    )
    anomaly_case = rng.randrange(60)
    if anomaly_case == 0:
        result.update(
            rng.choice(
                [
                    {"test_id": None},
                    {"test_id": -1},
                    {"cas_rn": None},
                    {"cas_rn": "UNLISTED"},
                ]
            )
        )
    elif anomaly_case == 1:
        lab.rows["tests"][-1].update(
            rng.choice([{"sample_id": None}, {"sample_id": 1}, {"facility_id": 9}])
        )
    elif anomaly_case < 5:
        lab.add("results", **{**result, "result_id": -result["result_id"]})
    for _ in range(rng.choice([0] * 12 + [1, 1, 3])):
        revised_at = loaded_at + timedelta(
            days=rng.choice([0, 0, 90]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        overrides = rng.choice(
            [
                {},
                {"detect_flag": "y"},
                {"result_text": None},
                {"cas_rn": "c-3"},
                {"result_id": 10**9},
            ]
        )
        overrides["received_at"] = revised_at + timedelta(
            days=7, microseconds=rng.choice([0, 1])
        )
        operation = _random_code_variant(rng, "PUT", "PUT", "PUT", "DELETE", "PATCH")
        overrides["validated_yn"] = _random_code_variant(rng, "Y", "Y", None)
        revision = lab.revise(result, revised_at.isoformat(), operation, **overrides)
        if rng.random() < 0.2:
            lab.add("result_revisions", **revision)


def _add_requests(lab: Lab, rng: random.Random) -> None:
    report_kinds = ["detects", "SUBFACILITY ", "fraction", "depth"] * 2 + [
        "contours",
        None,
    ]
    for request_id, report_kind in enumerate(report_kinds):
        is_valid = request_id < 4
        lab.add(
            "report_requests",
            request_id=request_id,
            report_kind=report_kind,
            facility_id=rng.choice([1, 2] if request_id < 8 else [77, None]),
            task_codes=(
                None if is_valid else rng.choice([" q1 ||Q1|Q9|", "Q,10|été", ""])
            ),
            grp_name="water " if request_id < 8 else rng.choice(["WATR", None]),
            chemical_names=(
                None if is_valid else "ORVANIUM| éthene|1,4-z|3-C|4-C|nothing"
            ),
            coord_type_code=(
                _random_code_variant(rng, "PLANE-FT", "LEGACY-FT")
                if is_valid
                else _random_code_variant(rng, "PLANE-M", None)
            ),
            units=rng.choice(["ug/l", "MG/L "] if is_valid else ["ug/dl", None]),
            action_level_code=(
                _random_code_variant(rng, "WATER-2021", "WATER-2016")
                if is_valid
                else _random_code_variant(rng, "ODD", "X", None)
            ),
            t_or_d=_random_code_variant(rng, "T", None),
            show_detects_only="n " if is_valid else None,
        )
