"""Column roles of a panel.

A ``PanelSpec`` names which column is the period, which the entity, which the
exposure (the rate denominator) and which are the measures, so the operators can
run on any panel. ``CRIME_PANEL`` describes the yearly crime estimates panel the
bundled jobs work on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eight offence counts every estimate row carries, in delivery order.
COUNTS = (
    "violent_crime",
    "homicide",
    "robbery",
    "aggravated_assault",
    "property_crime",
    "burglary",
    "larceny",
    "motor_vehicle_theft",
)

# The rape count was redefined; rows carry it under the old (legacy) and the
# widened (revised) definition, and the prepared panel splices both into one.
LEGACY = "rape_legacy"
REVISED = "rape_revised"
SPLICED = "rape_final"

# The nine measures of the prepared panel: the eight counts and the spliced one.
MEASURES = COUNTS + (SPLICED,)

# The ten yearly series per entity: exposure first, then the nine measures.
SERIES_COLUMNS = ("population",) + MEASURES

# The four measures the decade comparisons look at.
DECADE_MEASURES = ("violent_crime", "property_crime", "burglary", "larceny")

# The comparison years of the decade reports.
DECADE_YEARS = (1980, 1990, 2000, 2010, 2020)

TOTAL = "TOTAL"


@dataclass(frozen=True)
class PanelSpec:
    """Names the role of each column of a panel.

    ``entity`` is the column that identifies an entity (a code); ``total_label``
    is the value that marks the published total rows, which are not entities.
    """

    period: str = "year"
    entity: str = "area_code"
    exposure: str = "population"
    measures: tuple[str, ...] = MEASURES
    entity_name: str | None = "area_name"
    group: str | None = "state_abbr"
    total_label: str = TOTAL
    keys: tuple[str, ...] = field(default=())

    @property
    def key(self) -> tuple[str, str]:
        return (self.period, self.entity)

    @property
    def series_columns(self) -> tuple[str, ...]:
        return (self.exposure,) + tuple(self.measures)

    def with_measures(self, measures) -> "PanelSpec":
        return PanelSpec(
            period=self.period,
            entity=self.entity,
            exposure=self.exposure,
            measures=tuple(measures),
            entity_name=self.entity_name,
            group=self.group,
            total_label=self.total_label,
        )


CRIME_PANEL = PanelSpec()

# The state-level panel rolled up from areas: the entity is the state code.
STATE_PANEL = PanelSpec(entity="state_abbr", entity_name=None, group=None)
