"""Job parameters that control which results are selected and how they are screened."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Literal

from sitelabels.functions.codes import normalize_code, normalize_list, normalize_unit

ReportableTest = Literal["exact", "prefix"]


@dataclass(frozen=True)
class ReportSpec:
    """Selection and screening parameters.

    Accepts raw values from a saved request: codes may be in any case and have trailing spaces, and the two
    boolean flags may be strings, where only N means false.

    Attributes:
        facility_id: The facility to report on, or None for all facilities.
        tasks: Sampling events to include, as a list or a `|`-delimited string. None includes all.
        method_group: The named set of (method, fraction, analyte) members to report.
        chemicals: Display names to filter the group by, in the same format as `tasks`. None keeps the whole group.
        coord_type: The coordinate system used to map locations.
        units: The target unit for results and action levels, applied where a conversion factor exists.
        level_set: The set of screening levels. An unknown set flags no exceedances.
        reportable: "exact" selects results flagged YES, "prefix" any flag that starts with Y. None uses the
            job's default: "prefix" for the fraction and depth reports, and "exact" for all other jobs.
        fraction: For the subfacility report, T selects total results and any other value selects dissolved ones.
        detects_only: For the fraction report, whether to exclude non-detects from the labels.
        show_unvalidated: When false, an unvalidated clean sample is reported as not yet available.
    """

    facility_id: int | None = None
    tasks: Iterable[str] | str | None = None
    method_group: str = "WATER"
    chemicals: Iterable[str] | str | None = None
    coord_type: str | None = "PLANE-FT"
    units: str | None = "ug/l"
    level_set: str | None = "WATER-2021"
    reportable: ReportableTest | None = None
    fraction: str | None = "D"
    detects_only: bool | str | None = True
    show_unvalidated: bool | str | None = True

    def __post_init__(self) -> None:
        if self.reportable not in ("exact", "prefix", None):
            raise ValueError(
                f"reportable must be 'exact' or 'prefix', not {self.reportable!r}"
            )
        for name in ("method_group", "coord_type", "level_set", "fraction"):
            object.__setattr__(self, name, normalize_code(getattr(self, name)))
        for name in ("tasks", "chemicals"):
            object.__setattr__(self, name, normalize_list(getattr(self, name)))
        for name in ("detects_only", "show_unvalidated"):
            flag = getattr(self, name)
            object.__setattr__(
                self,
                name,
                flag if isinstance(flag, bool) else normalize_code(flag) != "N",
            )
        object.__setattr__(self, "units", normalize_unit(self.units))

    def prefix_by_default(self) -> ReportSpec:
        """Return a copy with `reportable` set to "prefix" unless it is already set."""
        return replace(self, reportable=self.reportable or "prefix")


# Default specs, used when the caller does not pass one to a job.
WATER = ReportSpec()
VOLATILES = ReportSpec(method_group="VOLATILES")
AROMATICS = ReportSpec(method_group="AROMATICS")
METALS = ReportSpec(method_group="METALS")
FUELS = ReportSpec(method_group="FUELS")
VAPORS = ReportSpec(method_group="VAPORS", units="ug/m3", level_set="VAPOR-2020")
SOILS = ReportSpec(method_group="SOILS", units="ug/kg", level_set="SOIL-2019")
