"""The warehouse build: staging views, intermediate tables, dimensions and facts.

``Warehouse`` ties the layers to a ``TableStore``. Its methods take raw
DataFrames (read with their declared schemas), so the same code runs a full
build from the landing folder or a load over any slice of landed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.merge import in_order
from tidewell.plans import intermediate as im
from tidewell.plans import marts
from tidewell.plans.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS
from tidewell.plans.staging import stage
from tidewell.sources.readers import read_raw
from tidewell.sources.schemas import RAW_KEYS
from tidewell.sources.tables import TableStore, materialize_view, side_by_side

# Raw tables a full build reads.
RAW_TABLES = (
    "raw_patients", "raw_facilities", "raw_staff", "raw_referrals", "raw_admissions",
    "raw_episodes", "raw_discharges", "raw_census", "raw_visits", "raw_billing_claims",
    "raw_budget", "raw_medications",
)

Builder = Callable[[Mapping[str, DataFrame], "Warehouse"], DataFrame]


@dataclass(frozen=True)
class Model:
    """An intermediate model: the raw tables it reads and how it is built."""

    name: str
    reads: tuple[str, ...]
    build: Builder


INTERMEDIATE: dict[str, Model] = {m.name: m for m in [
    Model("int_patients_deduplicated", ("raw_patients",),
          lambda s, w: im.patient_history(s["raw_patients"], w.as_of)),
    Model("int_facilities_deduplicated", ("raw_facilities",),
          lambda s, w: im.facilities_latest(s["raw_facilities"])),
    Model("int_staff_deduplicated", ("raw_staff",),
          lambda s, w: im.staff_latest(s["raw_staff"])),
    Model("int_admissions_deduplicated", ("raw_admissions",),
          lambda s, w: im.admissions_latest(s["raw_admissions"])),
    Model("int_discharges_deduplicated", ("raw_discharges",),
          lambda s, w: im.discharges_latest(s["raw_discharges"])),
    Model("int_referrals_deduplicated", ("raw_referrals",),
          lambda s, w: im.referrals_latest(s["raw_referrals"])),
    Model("int_referral_to_admission_funnel", ("raw_referrals", "raw_admissions"),
          lambda s, w: im.referral_funnel(s["raw_referrals"], s["raw_admissions"])),
    Model("int_episodes_deduplicated", ("raw_episodes", "raw_admissions", "raw_discharges"),
          lambda s, w: im.episodes_enriched(s["raw_episodes"], s["raw_admissions"],
                                            s["raw_discharges"], w.as_of)),
    Model("int_visits_deduplicated", ("raw_visits", "raw_staff"),
          lambda s, w: im.visits_enriched(s["raw_visits"], s["raw_staff"])),
    Model("int_billing_deduplicated", ("raw_billing_claims", "raw_episodes"),
          lambda s, w: im.billing_enriched(s["raw_billing_claims"], s["raw_episodes"])),
    Model("int_census_deduplicated", ("raw_census",),
          lambda s, w: im.census_facility_mix(w.store.write(
              im.census_latest(s["raw_census"]), "int", "int_census_latest"))),
    Model("int_budget_deduplicated", ("raw_budget",),
          lambda s, w: im.budget_targets(s["raw_budget"])),
    Model("int_budget_unpivoted", ("raw_budget",),
          lambda s, w: im.budget_metrics_long(s["raw_budget"])),
]}

# What each fact is loaded from when it is loaded on its own: the raw tables
# and the intermediate model written before the merge. Inputs that differ from
# the full build's intermediate table have a name of their own, so a single load
# leaves that table as it is.
FACT_INPUTS: dict[str, Model] = {
    "fact_admissions": INTERMEDIATE["int_admissions_deduplicated"],
    "fact_discharges": INTERMEDIATE["int_discharges_deduplicated"],
    "fact_referrals": INTERMEDIATE["int_referrals_deduplicated"],
    "fact_episodes": Model("fact_episodes_input", ("raw_episodes",),
                           lambda s, w: im.episodes_latest(s["raw_episodes"], w.as_of)),
    "fact_visits": INTERMEDIATE["int_visits_deduplicated"],
    "fact_billing": Model("fact_billing_input", ("raw_billing_claims", "raw_episodes"),
                          lambda s, w: im.billing_enriched(s["raw_billing_claims"],
                                                           s["raw_episodes"],
                                                           latest_episode=True)),
    "fact_census": Model("fact_census_input", ("raw_census",),
                         lambda s, w: im.census_latest(s["raw_census"])),
    "fact_budget": INTERMEDIATE["int_budget_deduplicated"],
}

# Raw table behind each mart table with a key, and that key.
MART_SOURCES = {"dim_patients": "raw_patients", "dim_facilities": "raw_facilities",
                "dim_staff": "raw_staff", **{f: FACT_INPUTS[f].reads[0] for f in marts.FACTS}}
MART_KEYS = {name: RAW_KEYS[table] for name, table in MART_SOURCES.items()}


@dataclass
class Warehouse:
    """One warehouse: where its tables live and the run's clock settings."""

    store: TableStore
    as_of: object = DEFAULT_AS_OF
    run_ts: object = DEFAULT_RUN_TS
    written: list[tuple[str, str]] = field(default_factory=list)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, **settings) -> "Warehouse":
        return cls(TableStore.fresh(spark, label), **settings)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    # -- staging ---------------------------------------------------------
    @staticmethod
    def staged(raws: Mapping[str, DataFrame], publish: bool = False) -> dict[str, DataFrame]:
        """Staged views of the given raw tables (published as ``stg_*`` if asked)."""
        out = {}
        for name, df in raws.items():
            out[name] = stage(df, name)
            if publish:
                materialize_view(out[name], "stg_" + name[len("raw_"):])
        return out

    # -- intermediate ----------------------------------------------------
    def write_intermediate(self, model: Model, staged: Mapping[str, DataFrame]) -> DataFrame:
        self.written.append(("intermediate", model.name))
        return self.store.write(model.build(staged, self), "int", model.name)

    def write_intermediates(self, staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write every intermediate table."""
        return side_by_side({name: partial(self.write_intermediate, model, staged)
                             for name, model in INTERMEDIATE.items()})

    # -- marts -----------------------------------------------------------
    def load_fact(self, fact: str, raws: Mapping[str, DataFrame],
                  full_refresh: bool = False) -> DataFrame:
        """Stage, rebuild the fact's intermediate table and merge it into the fact."""
        model = FACT_INPUTS[fact]
        staged = self.staged({t: raws[t] for t in model.reads})
        inter = self.write_intermediate(model, staged)
        return self.merge_fact(fact, inter, full_refresh)

    def merge_fact(self, fact: str, intermediate: DataFrame,
                   full_refresh: bool = False) -> DataFrame:
        self.written.append(("mart", fact))
        return marts.load_fact(fact, intermediate, self.store.path("marts", fact), self.run_ts,
                               full_refresh=full_refresh)

    def fact(self, fact: str) -> DataFrame | None:
        """The fact as stored, its columns in their declared order."""
        df = self.store.read("marts", fact)
        return None if df is None else in_order(df, marts.fact_columns(fact))

    def build_dim(self, dim: str, raws: Mapping[str, DataFrame]) -> DataFrame:
        """Write a dimension's intermediate table, then replace the dimension."""
        if dim == "dim_patients":
            st = self.staged({"raw_patients": raws["raw_patients"]})
            hist = self.write_intermediate(INTERMEDIATE["int_patients_deduplicated"], st)
            out = marts.dim_patients(hist, self.run_ts)
        elif dim == "dim_facilities":
            st = self.staged({"raw_facilities": raws["raw_facilities"]})
            fac = self.write_intermediate(INTERMEDIATE["int_facilities_deduplicated"], st)
            out = marts.dim_facilities(fac, self.run_ts)
        elif dim == "dim_staff":
            st = self.staged({"raw_staff": raws["raw_staff"]})
            stf = self.write_intermediate(INTERMEDIATE["int_staff_deduplicated"], st)
            out = marts.dim_staff(stf, self.run_ts)
        elif dim == "dim_date":
            out = marts.dim_date(self.spark)
        else:
            raise KeyError(dim)
        self.written.append(("mart", dim))
        return self.store.write(out, "marts", dim)

    # -- everything ------------------------------------------------------
    def full_build(self, raws: Mapping[str, DataFrame], full_refresh: bool = False) -> DataFrame:
        """Write every intermediate table, dimension and fact in dependency order.

        Facts that are stored already are continued, or loaded anew with ``full_refresh``.
        Returns one row per table written: layer, name and row count.
        """
        staged = self.staged(raws, publish=True)
        self.written.clear()
        ints = self.write_intermediates(staged)
        dims = {"dim_date": marts.dim_date(self.spark),
                "dim_patients": marts.dim_patients(ints["int_patients_deduplicated"], self.run_ts),
                "dim_facilities": marts.dim_facilities(ints["int_facilities_deduplicated"],
                                                       self.run_ts),
                "dim_staff": marts.dim_staff(ints["int_staff_deduplicated"], self.run_ts)}
        facts = {
            "fact_admissions": ints["int_admissions_deduplicated"],
            "fact_discharges": ints["int_discharges_deduplicated"],
            "fact_referrals": ints["int_referrals_deduplicated"],
            "fact_episodes": ints["int_episodes_deduplicated"],
            "fact_visits": ints["int_visits_deduplicated"],
            "fact_billing": im.billing_enriched(staged["raw_billing_claims"],
                                                staged["raw_episodes"], latest_episode=True),
            "fact_census": ints["int_census_deduplicated"],
            "fact_budget": ints["int_budget_deduplicated"],
        }
        self.written += [("mart", dim) for dim in dims]
        side_by_side({f: partial(self.merge_fact, f, rows, full_refresh) for f, rows in facts.items()}
                     | {d: partial(self.store.write, rows, "marts", d) for d, rows in dims.items()})
        return self.summary()

    def next_load(self, raws: Mapping[str, DataFrame], full_refresh: bool = False) -> DataFrame:
        """Continue the warehouse with all rows landed so far, and report what changed.

        Returns per mart table its rows before, the keys inserted, the keys whose latest
        version is another one now, and the rows after.
        """
        def versions(name: str, key: str) -> DataFrame:
            rows = self.store.read("marts", name)
            rows = raws[MART_SOURCES[name]].where("false") if rows is None else rows
            return self.store.write(rows.select(F.col(key).alias("key"), F.col("_loaded_at")
                                                .alias("was_loaded_at")), "before", name)

        before = side_by_side({name: partial(versions, name, key)
                               for name, key in MART_KEYS.items()})
        self.full_build(raws, full_refresh)
        return reduce(DataFrame.unionByName, [self._changes(name, key, before[name])
                                              for name, key in MART_KEYS.items()])

    def _changes(self, name: str, key: str, before: DataFrame) -> DataFrame:
        after = self.table("mart", name).select(F.col(key).alias("key"), "_loaded_at")
        return (after.join(before, "key", "full")
                .agg(F.count("was_loaded_at").alias("rows_before"),
                     F.count_if(F.col("was_loaded_at").isNull()).alias("inserted"),
                     F.count_if(F.col("was_loaded_at") != F.col("_loaded_at")).alias("updated"),
                     F.count("_loaded_at").alias("rows_after"))
                .select(F.lit(name).alias("table_name"), "*"))

    def table(self, layer: str, name: str) -> DataFrame:
        folder = "int" if layer == "intermediate" else "marts"
        df = self.fact(name) if name in marts.FACTS else self.store.read(folder, name)
        if df is None:
            raise KeyError(f"{layer} table {name} has not been written")
        return df

    def summary(self) -> DataFrame:
        """Row counts of the tables written so far, one row per table."""
        parts = [self.table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                     F.lit(layer).alias("layer"), F.lit(name).alias("model_name"), "row_count")
                 for layer, name in dict.fromkeys(self.written)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def read_raws(spark: SparkSession, raw_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Raw tables from ``raw_dir``, read with their declared schemas."""
    return {t: read_raw(spark, raw_dir, t) for t in tables}
