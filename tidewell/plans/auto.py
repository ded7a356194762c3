"""Schema-driven pipeline: the same three layers for any table.

From a table's schema alone this guesses its key, its version time column,
each column's role and whether it is a dimension or a fact, then stages,
deduplicates and publishes it. Guesses go by name, so every guess can be
overridden through ``AutoPlan``.

Rules:

* names are snake-cased (``PatID`` -> ``pat_id``, ``_loaded_at`` -> ``loaded_at``);
* the key is the first column named ``id`` or ending in ``_id``, else the first;
* the time column is the first present of the usual change-stamp names, else
  the first name containing ``DATE`` or ``TIME``, else none (any row is kept);
* a column is meta (leading ``_`` or a change-feed column), the key, a date
  (name contains ``DATE`` or ``TIME``), numeric (by type) or an attribute;
  text attributes are trimmed and upper-cased, everything else passes;
* a table is a dimension when its name contains an entity word, else a fact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.functions.keys import hash_key
from tidewell.functions.text import clean_code, snake_case
from tidewell.operators.merge import incremental_load
from tidewell.operators.quality import key_check_counts
from tidewell.operators.versions import latest_per_key
from tidewell.plans.settings import ts_literal
from tidewell.sources.tables import TableStore, read_table, side_by_side, write_table

# Change-stamp column names, in order of preference.
TIME_COLUMN_NAMES = ("modified_date", "updated_at", "modified_at", "update_date",
                     "created_date", "created_at", "loaded_at", "_loaded_at")

# Change-feed columns that count as metadata.
CHANGE_FEED_COLUMNS = ("METADATA$ACTION", "METADATA$ISUPDATE", "METADATA$ROW_ID")

# Words that make a table a dimension.
DIMENSION_WORDS = ("PATIENT", "STAFF", "FACILITY", "PROVIDER", "PHYSICIAN", "LOCATION",
                   "DEPARTMENT", "PAYER", "INSURER", "ORGANIZATION", "EMPLOYEE", "USER",
                   "CUSTOMER", "PRODUCT", "ITEM")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def guess_key(columns: Sequence[str]) -> str:
    for c in columns:
        if c.lower() == "id" or c.lower().endswith("_id"):
            return c
    return columns[0]


def guess_time_column(columns: Sequence[str]) -> str | None:
    lowered = {c.lower(): c for c in columns}
    for name in TIME_COLUMN_NAMES:
        if name in lowered:
            return lowered[name]
    for c in columns:
        if "DATE" in c.upper() or "TIME" in c.upper():
            return c
    return None


def column_role(original: str, staged: str, dtype: T.DataType, key: str) -> str:
    if original.startswith("_") or original.upper() in CHANGE_FEED_COLUMNS:
        return "meta"
    if staged == key:
        return "key"
    if "DATE" in staged.upper() or "TIME" in staged.upper():
        return "date"
    if isinstance(dtype, _NUMERIC):
        return "numeric"
    return "attribute"


def table_kind(table: str) -> str:
    return "dim" if any(w in table.upper() for w in DIMENSION_WORDS) else "fact"


def mart_name(table: str) -> str:
    name = snake_case(table)
    return name[len("raw_"):] if name.startswith("raw_") else name


@dataclass
class AutoPlan:
    """What the pipeline guessed (or was told) about one table."""

    table: str
    renames: dict[str, str]
    roles: dict[str, str]
    key: str
    time_column: str | None
    kind: str
    name: str = ""
    model_names: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not self.name:
            self.name = mart_name(self.table)
        base = snake_case(self.table)
        self.model_names = {"staging": f"stg_{base}",
                            "intermediate": f"int_{base}_deduplicated",
                            "mart": f"{self.kind}_{self.name}"}

    @property
    def pk(self) -> str:
        return f"pk_{self.name}"


def plan_table(table: str, df: DataFrame, key: str | None = None,
               time_column: str | None = "", kind: str | None = None) -> AutoPlan:
    """Guess a table's staging names, key, time column, roles and kind.

    Guesses are made on the staged names, so they always name a staged
    column. Pass ``key``, ``time_column`` (None for none) or ``kind`` to
    override a guess.
    """
    renames = {c: snake_case(c) for c in df.columns}
    staged = list(renames.values())
    if len(set(staged)) != len(staged):
        raise ValueError(f"{table}: staged column names collide: {staged}")
    key = key or guess_key(staged)
    time_col = guess_time_column(staged) if time_column == "" else time_column
    types = {f.name: f.dataType for f in df.schema.fields}
    roles = {renames[c]: column_role(c, renames[c], types[c], key) for c in df.columns}
    return AutoPlan(table, renames, roles, key, time_col, kind or table_kind(table))


def auto_stage(df: DataFrame, plan: AutoPlan) -> DataFrame:
    """Snake-case the names and clean text attributes; one row per input row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for original, staged in plan.renames.items():
        c = F.col(f"`{original}`")
        if plan.roles[staged] == "attribute" and isinstance(types[original], T.StringType):
            c = clean_code(c)
        cols.append(c.alias(staged))
    return df.select(*cols)


def auto_deduplicate(staged: DataFrame, plan: AutoPlan) -> DataFrame:
    """Newest row per key by the time column (NULL last); any row if there is none."""
    order = []
    if plan.time_column:
        order.append(F.col(plan.time_column).desc_nulls_last())
    order.append(F.xxhash64(*[F.col(c) for c in staged.columns]).desc())
    return latest_per_key(staged, plan.key, order)


def auto_mart(deduplicated: DataFrame, plan: AutoPlan, target_path: str, run_ts) -> DataFrame:
    """Add ``pk_<name>`` and ``_updated_at``; replace a dimension, merge a fact.

    A fact merges rows above its time column's stored maximum, or above the
    greatest key when it has no time column.
    """
    rows = deduplicated.select(hash_key(plan.key).alias(plan.pk), *deduplicated.columns,
                               ts_literal(run_ts).alias("_updated_at"))
    if plan.kind == "dim":
        write_table(rows, target_path)
        return read_table(rows.sparkSession, target_path)
    mark = plan.time_column or plan.key
    return incremental_load(rows, target_path, plan.key, mark)


def auto_key_checks(layers: Mapping[str, DataFrame], plan: AutoPlan) -> DataFrame:
    """Not-null and unique checks on the key in every layer (``pk_<name>`` in the mart)."""
    parts = []
    for layer, df in layers.items():
        col = plan.pk if layer == "mart" else plan.key
        parts.append(key_check_counts(df, plan.model_names[layer], not_null=[col],
                                      unique=[col]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class AutoBuild:
    summary: DataFrame
    checks: DataFrame
    plans: dict[str, AutoPlan]


def auto_pipeline(tables: Mapping[str, DataFrame], store: TableStore, run_ts,
                  overrides: Mapping[str, Mapping] | None = None) -> AutoBuild:
    """Run staging, deduplication and publication over many tables.

    Staged tables are published as views; deduplicated tables and marts are
    written to ``store``. Returns a summary (table, layer, model, rows) and the
    key checks of every layer.
    """
    overrides = overrides or {}
    plans = {t: plan_table(t, df, **overrides.get(t, {})) for t, df in tables.items()}

    def build(table: str) -> dict[str, DataFrame]:
        plan = plans[table]
        staged = auto_stage(tables[table], plan)
        staged.createOrReplaceTempView(plan.model_names["staging"])
        dedup = store.write(auto_deduplicate(staged, plan), "int",
                            plan.model_names["intermediate"])
        mart = auto_mart(dedup, plan, store.path("marts", plan.model_names["mart"]), run_ts)
        return {"staging": staged, "intermediate": dedup, "mart": mart}

    built = side_by_side({t: partial(build, t) for t in tables})
    summary = reduce(DataFrame.unionByName, [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(layer).alias("layer"),
            F.lit(plans[table].model_names[layer]).alias("model_name"), "row_count")
        for table, layers in built.items() for layer, frame in layers.items()])
    check_rows = reduce(DataFrame.unionByName,
                        [auto_key_checks(layers, plans[table]) for table, layers in built.items()])
    return AutoBuild(summary, check_rows, plans)
