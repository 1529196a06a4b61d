"""Site energy anomaly alerts, updated from the telemetry change log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantroom.entities import TELEMETRY
from plantroom.lake.folders import GOLD, Lake
from plantroom.lake.keyed import ChangeScope
from plantroom.lake.layouts import SinglePartitionScheme
from plantroom.operators.changes import SOURCE_ORDER
from plantroom.operators.reports import site_energy_spikes
from plantroom.plans.current import FactTables
from plantroom.plans.gold import SITE_DAILY_ENERGY

TABLE = "site_energy_alerts"
_LAYOUT = SinglePartitionScheme()
_SCHEMA = (
    "site_id string, site_name string, day date, daily_energy double, avg_energy double,"
    " stddev_energy double"
)


class EnergyAlertTables(FactTables):
    """Tables of power readings and daily site energy anomalies, populated by `start_ingest`.

    A change to one day shifts the site's baseline, which can raise or clear an alert on any other
    day. Every update therefore recomputes all alerts, using only the small daily site aggregate.
    """

    def __init__(self, lake: Lake, sites: DataFrame) -> None:
        columns = ["id", *SITE_DAILY_ENERGY.inputs]
        super().__init__(
            lake,
            TELEMETRY,
            SOURCE_ORDER,
            [SITE_DAILY_ENERGY],
            f"{TABLE}_readings",
            columns,
        )
        self._sites = sites
        self._alerts = lake.segmented(
            GOLD, TABLE, _SCHEMA, ["site_id", "day"], _LAYOUT.column
        )

    def alerts(self) -> DataFrame:
        return self._alerts.read().select(*self._alerts.schema.names)

    def refresh_gold(self) -> None:
        super().refresh_gold()
        self._decide_alerts()

    def revise_gold(self, scope: ChangeScope) -> None:
        super().revise_gold(scope)
        self._decide_alerts()

    def _decide_alerts(self) -> None:
        spikes_df = site_energy_spikes(SITE_DAILY_ENERGY.read(self.lake), self._sites)
        self._alerts.replace(_LAYOUT.assign(spikes_df))
