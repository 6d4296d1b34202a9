"""The ledger chain as one lazy plan over a set of source tables.

``LedgerPipeline`` wires the operators in their dependency order (tagged lines -> daily ledger -> weekly live
ledger; history lines -> typed history; decisions + name matches -> customer map; all of them -> conformed
ledger). Jobs that store a stage (refresh, history import, map merge) replace the stage here with the stored
table via ``with_stage``.

Stages that feed several consumers (the live ledger feeds the customer map twice and the conformed ledger once) are
computed once per pipeline and stored as Parquet in the cluster's shared folder, which also cuts the lineage of the long
chain and lets each consumer read only its columns. A pipeline is made for one report or job and never kept: the next one reads the sources anew.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from marginledger.llm.storage import stored
from marginledger.operators import conform, facts, identity, ledger, revenue, versions
from marginledger.sources import category_map, external_hours, history_csv
from marginledger.sources.tables import SourceTables


#: Stages that several consumers read.
SHARED_STAGES = {"live", "history"}


@dataclass
class LedgerPipeline:
    sources: SourceTables
    stages: dict[str, DataFrame] = field(default_factory=dict)
    date_from: dt.date | None = None
    date_to: dt.date | None = None
    _built: dict[str, DataFrame] = field(default_factory=dict, init=False)

    def with_stage(self, **frames: DataFrame) -> "LedgerPipeline":
        """A pipeline that takes these stages as given; whatever was built without them is built again."""
        return LedgerPipeline(self.sources, self.stages | frames, self.date_from, self.date_to)

    def _stage(self, name: str, build, shared: bool = False) -> DataFrame:
        if name in self.stages:
            return self.stages[name]
        if name not in self._built:
            frame = build()
            if shared or name in SHARED_STAGES:
                frame = stored(frame)
            self._built[name] = frame
        return self._built[name]

    # --- cost ledger -------------------------------------------------------------------------------------------
    @property
    def paid_hours(self) -> DataFrame:
        return facts.paid_hours_by_validity(self.sources.arbeidstijd, self.sources.arbeidstijdtypes)

    @property
    def fact_lines(self) -> DataFrame:
        s = self.sources
        lines = facts.payroll_fact_lines(s.loonregels, s.facturen, s.arbeidstijd, s.arbeidstijdtypes)
        return ledger.restrict_dates(lines, self.date_from, self.date_to)

    @property
    def contract_days(self) -> DataFrame:
        return self._stage("contract_days", lambda: ledger.sum_per_contract_day(self.fact_lines))

    @property
    def current_contracts(self) -> DataFrame:
        return self._stage("current_contracts", lambda: versions.contract_versions(self.sources.contracten))

    @property
    def current_persons(self) -> DataFrame:
        return versions.person_versions(self.sources.personen)

    @property
    def daily_exact(self) -> DataFrame:
        return self._stage(
            "daily_exact",
            lambda: ledger.exact_daily(self.contract_days, self.current_contracts, self.current_persons),
        )

    @property
    def daily(self) -> DataFrame:
        return ledger.as_reported(self.daily_exact)

    # --- revenue and weekly live ledger ------------------------------------------------------------------------
    @property
    def revenue(self) -> DataFrame:
        return self._stage(
            "revenue", lambda: revenue.revenue_by_person_day(self.sources.facturen, self.sources.te_factureren)
        )

    @property
    def live(self) -> DataFrame:
        return self._stage(
            "live", lambda: revenue.weekly_live_ledger(self.daily_exact, self.revenue, self.sources.klant)
        )

    @property
    def unattached_to_bill(self) -> DataFrame:
        return revenue.unattached_to_bill(self.revenue, self.daily_exact)

    # --- history, maps, conformed ledger -----------------------------------------------------------------------
    @property
    def history_records(self) -> DataFrame:
        return self._stage(
            "history_records", lambda: history_csv.with_fields(history_csv.records(self.sources.historiek_regels))
        )

    @property
    def history(self) -> DataFrame:
        return self._stage("history", lambda: history_csv.typed_history(self.history_records))

    @property
    def history_quarantine(self) -> DataFrame:
        return history_csv.quarantine(self.history_records)

    @property
    def category_map(self) -> DataFrame:
        return self._stage("category_map", lambda: category_map.build_category_map(self.sources.sektie_map))

    @property
    def external_hours(self) -> DataFrame:
        return self._stage("external_hours", lambda: external_hours.checked_hours(self.sources.uren_extern))

    @property
    def auto_matches(self) -> DataFrame:
        return identity.auto_customer_matches(self.history, self.live)

    @property
    def customer_map(self) -> DataFrame:
        return self._stage(
            "customer_map",
            lambda: identity.merge_customer_map(self.auto_matches, self.sources.klant_beslissingen, self.live),
        )

    @property
    def unmapped_history_customers(self) -> DataFrame:
        return identity.unmapped_history_customers(self.history, self.customer_map)

    @property
    def conformed(self) -> DataFrame:
        return self._stage(
            "conformed",
            lambda: conform.conformed_ledger(self.history, self.live, self.customer_map, self.category_map),
        )

    @property
    def conformed_once(self) -> DataFrame:
        """The conformed ledger for reports that scan it several times."""
        return self._stage("conformed_once", lambda: self.conformed, shared=True)
