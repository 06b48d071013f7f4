"""Running a whole load and storing the warehouse.

Storage layout. A warehouse is a root folder on top of a base (the tables as
earlier loads left them, ``<base>/<table>.parquet``)::

    <root>/<table>.parquet/load_id=<id>/attempt=<a>/    what one load wrote
    <root>/_written/<table>.parquet                     which of these are complete
    <root>/_commits.parquet                             which loads count, and in what order

Facts are append-only: a load writes only its own rows, so a load costs the
size of the extract, not of the history. All loads of a fact share one
partitioned folder, so reading the history is one scan, however many loads there
are. Dimensions are small next to the facts; each load writes a new version of
them. The accepted rows of the extract and the rejected ones are stored alike.

A load counts from the moment its commit record exists, so readers see all of its
tables or none. Nothing is ever deleted or overwritten. A resumed load reads which
tables an earlier attempt finished and computes only the others. A load that is taken
back gets a second record, which drops its facts and names new dimensions. Fact ids
depend only on the load's input and ``load_id``, so rewritten rows are identical rows.

One writer per warehouse at a time is assumed; there is no cross-table
transaction beyond the commit record.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import schemas
from workforce.functions import DEFAULT_AS_OF, as_date
from workforce.operators.joins import many_rows
from workforce.operators.keys import load_id_range
from workforce.plans import loads, quality
from workforce.schemas import DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT, STAGING
from workforce.session import checkpoint_root
from workforce.sources.records import add_record, read_records
from workforce.sources.tables import read_table, table_path

REJECTS = "staging_rejects"
FACT_TABLES = (PERFORMANCE_FACT, RETENTION_FACT)
COMMIT_SCHEMA = (
    "commit_number bigint, load_id bigint, as_of date, source string, taken_back boolean, table_name string, attempt string"
)
_WRITTEN_SCHEMA = "load_id bigint, attempt string"


class LoadRejected(RuntimeError):
    """A load found constraint violations and wrote nothing."""

    def __init__(self, violations: list[tuple[str, str, str, int]]):
        self.violations = violations
        lines = "; ".join(f"{c} {t}.{col}: {n}" for c, t, col, n in violations)
        super().__init__(f"load rejected, nothing written: {lines}")


def _ddl(table: str) -> str:
    """The columns of a table as stored: its partition columns come last."""
    if table == REJECTS:
        return f"{_ddl(STAGING).removesuffix(', load_id bigint, attempt string')}, reasons array<string>, load_id bigint, attempt string"
    date = schemas.SPECS[table].date_column
    kinds = {f.name: f.dataType.simpleString() for f in schemas.schema_of(table).fields}
    plain = ", ".join(f"{name} {kind}" for name, kind in kinds.items() if name != date)
    return f"{plain}, load_id bigint, attempt string" + (f", {date} {kinds[date]}" if date else "")


# --------------------------------------------------------------------------
# Reading a warehouse


@dataclass
class Warehouse:
    """The committed state of a warehouse: a base plus its committed loads.

    Loads count in the order of their commits, whatever their ids. With
    ``until``, it is the state right after that commit.
    """

    spark: SparkSession
    root: str
    base: str | None = None
    until: int | None = None

    def commits(self) -> DataFrame:
        """One row per table of each commit (see ``COMMIT_SCHEMA``)."""
        records = read_records(self.spark, table_path(self.root, "_commits"), COMMIT_SCHEMA)
        return records if self.until is None else records.where(F.col("commit_number") <= self.until)

    def loads(self) -> DataFrame:
        """The commits of the loads that count: those not taken back."""
        taken_back = self.commits().where("taken_back").select("load_id").distinct()
        return self.commits().where("not taken_back").join(F.broadcast(taken_back), "load_id", "left_anti")

    def frozen(self) -> Warehouse:
        """The state as it is now, whatever is committed later."""
        last = self.commits().agg(F.max("commit_number")).first()[0]
        return replace(self, until=last or 0)

    def tables(self) -> dict[str, DataFrame]:
        now = self.frozen()
        return {t: now.table(t) for t in schemas.TABLE_NAMES}

    def table(self, name: str) -> DataFrame:
        if name in FACT_TABLES:
            loaded = self.loaded(name).select(*schemas.columns_of(name))
            return read_table(self.spark, self.base, name).unionByName(loaded) if self.base else loaded
        versions = self.loads() if name == STAGING else self.commits()
        latest = versions.where(F.col("table_name") == name).orderBy(F.desc("commit_number")).first()
        if latest:
            return self.attempt(name, latest.load_id, latest.attempt)
        if self.base:
            return read_table(self.spark, self.base, name)
        return self.spark.createDataFrame([], schemas.schema_of(name))

    def attempt(self, name: str, load_id: int, attempt: str) -> DataFrame:
        """What one attempt of a load wrote of a table."""
        return self.spark.read.schema(schemas.schema_of(name)).parquet(attempt_path(self.root, name, load_id, attempt))

    def loaded(self, name: str, source: str | None = None) -> DataFrame:
        """The rows of all loads that count, with their ``load_id``; of one stream's only if ``source`` names it.

        One scan of the table's folder. The committed attempts, two short values for
        each load, are broadcast to drop unfinished ones.
        """
        counted = self.loads().where(F.col("table_name") == name)
        if source is not None:
            counted = counted.where(F.col("source").startswith(f"{source}#"))
        rows = read_records(self.spark, table_path(self.root, name), _ddl(name))
        return rows.join(F.broadcast(counted.select("load_id", "attempt")), ["load_id", "attempt"], "left_semi").drop("attempt")

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of its name, for ad hoc SQL."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        return list(schemas.TABLE_NAMES)

    def row_counts(self) -> DataFrame:
        """table_name, row_count of every table, read back from storage (one job)."""
        parts = [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t, df in self.tables().items()
        ]
        return reduce(lambda a, b: a.unionByName(b), parts)

    def rows_by_day(self) -> DataFrame:
        """table_name, day, row_count: rows per hire date, calendar day or fact date; the extract has no day."""
        days = {DIM_EMPLOYEE: "hire_date", DIM_TIME: "date_key", PERFORMANCE_FACT: "date_key", RETENTION_FACT: "event_date"}
        parts = [
            df.groupBy((F.col(days[t]) if t in days else F.lit(None).cast("date")).alias("day")).agg(F.count("*").alias("row_count"))
            .select(F.lit(t).alias("table_name"), "day", "row_count")
            for t, df in self.tables().items()
        ]
        return reduce(lambda a, b: a.unionByName(b), parts)


# --------------------------------------------------------------------------
# Checking a load


def _materialized(df: DataFrame) -> DataFrame:
    """Compute now into the shared checkpoint folder, so later jobs share one computation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _id_reuse(new: DataFrame, existing: DataFrame, key: str, table: str, load_id: int) -> DataFrame:
    """New fact ids already used by stored rows (only stored ids in this load's range can clash)."""
    stored = existing.select(key).where(F.col(key).between(*load_id_range(load_id)))
    clash = new.select(key).join(many_rows(stored), key, "left_semi")
    return clash.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("primary_key").alias("check_name"), F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"), "n",
    )


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows breaking each per-row rule of one table, counted in a single scan."""
    counts = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)])
    return reduce(
        lambda a, b: a.unionByName(b),
        [
            counts.select(
                F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"), F.col(f"_r{i}").cast("bigint").alias("n"),
            )
            for i, (check, column, _) in enumerate(rules)
        ],
    )


def _table_rules(table: str, extra: list[tuple[str, str, Column]] = ()) -> list[tuple[str, str, Column]]:
    spec = schemas.SPECS[table]
    rules = [("not_null", c, F.col(c).isNull()) for c in spec.required]
    rules += [
        ("string_length", c, F.coalesce(quality.text_length(c) > F.lit(n), F.lit(False)))
        for c, n in spec.max_length.items()
    ]
    return rules + list(extra)


def _key_repeats(df: DataFrame, table: str) -> DataFrame:
    key = schemas.SPECS[table].primary_key
    bad = quality.primary_key_violations(df, table, key)
    return bad.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("n")).select(
        F.lit("primary_key").alias("check_name"), F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"), F.col("n").cast("bigint"),
    )


def _orphans(fact: DataFrame, table: str, date_col: str, dim_employee: DataFrame, dim_time: DataFrame):
    employees = dim_employee.select("employee_id").distinct()
    no_employee = fact.where(F.col("employee_id").isNotNull()).join(many_rows(employees), "employee_id", "left_anti")
    # Rows are counted by day first, so one busy day costs the join no more than any other.
    days = fact.where(F.col(date_col).isNotNull()).groupBy(date_col).agg(F.count("*").alias("n"))
    no_date = days.join(many_rows(dim_time.select(F.col("date_key").alias(date_col))), date_col, "left_anti")
    return [
        no_employee.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("foreign_key").alias("check_name"), F.lit(table).alias("table_name"),
            F.lit("employee").alias("column_name"), "n",
        ),
        no_date.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(
            F.lit("foreign_key").alias("check_name"), F.lit(table).alias("table_name"),
            F.lit("date").alias("column_name"), "n",
        ),
    ]


def load_violations(new: dict[str, DataFrame], current: dict[str, DataFrame], as_of, load_id: int) -> DataFrame:
    """Constraint violations of the accepted rows and of the rows the load adds.

    ``new`` has the tables that the load writes. Stored rows are kept as they are; the
    only change a load makes to them is a filled hire date, which no constraint
    restricts. Per-row rules (not-null, length, range) of each table are one aggregate
    over one scan; keys and references need one grouping or anti join each.

    Long form: check_name, table_name, column_name, n (only rows with n > 0).
    """
    stg, perf_new, ret_new = new[STAGING], new[PERFORMANCE_FACT], new[RETENTION_FACT]
    emp_new = loads.added_employees(stg, current[DIM_EMPLOYEE]).select(*schemas.columns_of(DIM_EMPLOYEE))
    days_new = loads.added_days(current[DIM_TIME], *loads.calendar_year_of(as_of))
    lo, hi = schemas.SCORE_RANGE
    score = F.col("performance_score")
    role_feed = F.coalesce(quality.text_length("JobRole") > F.lit(schemas.ROLE_LIMIT), F.lit(False))
    parts = [
        _row_rules(stg, STAGING, _table_rules(STAGING, [("string_length", quality.ROLE_FEED_COLUMN, role_feed)])),
        _row_rules(emp_new, DIM_EMPLOYEE, _table_rules(DIM_EMPLOYEE)),
        _row_rules(days_new, DIM_TIME, _table_rules(DIM_TIME)),
        _row_rules(
            perf_new, PERFORMANCE_FACT,
            _table_rules(PERFORMANCE_FACT, [("score_range", "performance_score", (score < lo) | (score > hi))]),
        ),
        _row_rules(ret_new, RETENTION_FACT, _table_rules(RETENTION_FACT)),
        _key_repeats(stg, STAGING),
        _key_repeats(emp_new, DIM_EMPLOYEE),
        _key_repeats(days_new, DIM_TIME),
        _key_repeats(perf_new, PERFORMANCE_FACT),
        _key_repeats(ret_new, RETENTION_FACT),
        *_orphans(perf_new, PERFORMANCE_FACT, "date_key", new[DIM_EMPLOYEE], new[DIM_TIME]),
        *_orphans(ret_new, RETENTION_FACT, "event_date", new[DIM_EMPLOYEE], new[DIM_TIME]),
        _id_reuse(perf_new, current[PERFORMANCE_FACT], "perf_id", PERFORMANCE_FACT, load_id),
        _id_reuse(ret_new, current[RETENTION_FACT], "event_id", RETENTION_FACT, load_id),
    ]
    return quality.collect_summaries(parts).where(F.col("n") > 0)


# --------------------------------------------------------------------------
# Writing


def write_table(df: DataFrame, table: str, path: str, mode: str = "errorifexists") -> None:
    """Write a declared table; facts are partitioned by their date column."""
    writer = df.select(*schemas.columns_of(table)).write.mode(mode)
    date_col = schemas.SPECS[table].date_column
    if date_col:
        writer = writer.partitionBy(date_col)
    writer.parquet(path)


def attempt_path(root: str, table: str, load_id: int, attempt: str) -> str:
    """Where one attempt of a load writes one table."""
    return f"{table_path(root, table)}/load_id={load_id}/attempt={attempt}"


def write_attempt(root: str, load_id: int, attempt: str, tables: dict[str, DataFrame], after_write: Callable[[str], None] | None = None) -> dict[str, str]:
    """Write the tables of a load side by side and note each one as it is finished; returns their attempts."""

    def store(item: tuple[str, DataFrame]) -> None:
        table, df = item
        path = attempt_path(root, table, load_id, attempt)
        if table == REJECTS:
            df.write.parquet(path)
        else:
            write_table(df, table, path)
        add_record(df.sparkSession, f"{root.rstrip('/')}/_written/{table}.parquet", _WRITTEN_SCHEMA, (load_id, attempt))
        if after_write is not None:
            after_write(table)

    with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
        list(pool.map(store, tables.items()))
    return dict.fromkeys(tables, attempt)


def finished_tables(spark: SparkSession, root: str, load_id: int) -> dict[str, str]:
    """The tables that earlier attempts of a load finished, each with one such attempt."""
    found = {}
    for table in (*schemas.TABLE_NAMES, REJECTS):
        done = read_records(spark, f"{root.rstrip('/')}/_written/{table}.parquet", _WRITTEN_SCHEMA)
        row = done.where(F.col("load_id") == load_id).agg(F.min("attempt")).first()
        if row[0] is not None:
            found[table] = row[0]
    return found


def commit(target: Warehouse, load_id: int, as_of, attempts: dict[str, str], source: str | None = None, taken_back: bool = False) -> None:
    """Make the written tables count, all at once: the record is one file, moved into place whole."""
    number = (replace(target, until=None).commits().agg(F.max("commit_number")).first()[0] or 0) + 1
    rows = [(number, load_id, as_date(as_of), source, taken_back, t, a) for t, a in attempts.items()]
    add_record(target.spark, table_path(target.root, "_commits"), COMMIT_SCHEMA, *rows)


def planned_tables(accepted: DataFrame, current: dict[str, DataFrame], as_of, load_id: int) -> dict[str, DataFrame]:
    """The tables that a load of the accepted rows writes, not computed yet."""
    employees = loads.load_dim_employee(accepted, current[DIM_EMPLOYEE])
    return {
        DIM_EMPLOYEE: loads.backfill_hire_date(employees, accepted, as_of),
        DIM_TIME: loads.load_dim_time(current[DIM_TIME], *loads.calendar_year_of(as_of)),
        PERFORMANCE_FACT: loads.load_performance_fact(accepted, as_of, load_id),
        RETENTION_FACT: loads.load_retention_fact(accepted, as_of, load_id),
    }


def build_warehouse(
    spark: SparkSession,
    source: Warehouse | str,
    root: str,
    as_of=DEFAULT_AS_OF,
    load_id: int = 1,
    staging: DataFrame | None = None,
    resume: bool = False,
    after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run one full load and store it under ``root``.

    ``source`` is the warehouse the load starts from (a ``Warehouse`` or the
    folder of the five given tables); ``staging`` replaces its extract when given.
    Rows that break a rule of the quarantine are stored with their reasons, the others
    are loaded. Before anything is written, they and all rows to add are checked; on any
    violation ``LoadRejected`` is raised and nothing is written.

    ``resume=True`` finishes a load that stopped part-way: tables that an earlier
    attempt wrote completely are kept and not computed again. As writing starts only
    after the checks, they are not repeated then. ``after_write`` is called with each
    table name once it is stored.

    Returns table_name, row_count of each table after the load, read back.
    """
    if load_id < 1:
        raise ValueError("load ids start at 1; the negative ones belong to streams")
    as_of = as_date(as_of)
    base = source.base if isinstance(source, Warehouse) else source
    target = Warehouse(spark, root, base=base)
    done = target.commits().where((F.col("load_id") == load_id) & ~F.col("taken_back")).agg(F.max("commit_number")).first()[0]
    if done is not None:
        if resume:
            return replace(target, until=done).row_counts()
        raise RuntimeError(f"load {load_id} is already committed under {root}")

    finished = finished_tables(spark, root, load_id) if resume else {}
    current = (source if isinstance(source, Warehouse) else target).tables()
    new = {}
    if STAGING in finished:
        accepted = target.attempt(STAGING, load_id, finished[STAGING])
    if STAGING not in finished or REJECTS not in finished:
        extract = loads.conform_schema(current[STAGING] if staging is None else staging)
        judged = _materialized(quality.quarantine_staging_rows(extract))
        new[REJECTS] = judged.where("size(reasons) > 0")
        if STAGING not in finished:
            accepted = new[STAGING] = judged.where("size(reasons) = 0").drop("reasons")
    new |= planned_tables(accepted, current, as_of, load_id)
    new = {t: df for t, df in new.items() if t not in finished}
    # New facts feed both the checks and the writes, so they are computed once.
    facts = [t for t in FACT_TABLES if t in new]
    if not finished:
        with ThreadPoolExecutor(max_workers=2) as pool:
            new |= zip(facts, pool.map(_materialized, [new[t] for t in facts]), strict=True)
        bad = load_violations(new, current, as_of, load_id).collect()
        if bad:
            raise LoadRejected([(r.check_name, r.table_name, r.column_name, r.n) for r in bad])

    attempts = finished | write_attempt(root, load_id, uuid.uuid4().hex[:12], new, after_write)
    commit(target, load_id, as_of, attempts)
    return target.row_counts()


def resume_warehouse_load(
    spark: SparkSession,
    source: Warehouse | str,
    root: str,
    as_of=DEFAULT_AS_OF,
    load_id: int = 1,
    staging: DataFrame | None = None,
) -> DataFrame:
    """Finish a load that stopped part-way, without losing or repeating rows."""
    return build_warehouse(spark, source, root, as_of, load_id, staging, resume=True)


# --------------------------------------------------------------------------
# Taking a load back


def undo_warehouse_load(warehouse: Warehouse, load_id: int) -> DataFrame:
    """Leave the warehouse as if a committed load had never run, keeping all other loads.

    Its facts stop counting. The dimensions are made anew from the base and what the
    other loads brought, so an employee or a hire date that another load would have given
    is there as that load gives it. All tables change with one commit record. A load that
    never ran or is taken back already changes nothing, and its id can't be used again.

    Returns table_name, day and row_count, as ``Warehouse.rows_by_day`` does.
    """
    now = replace(warehouse, until=None)
    target = now.loads().where(F.col("load_id") == load_id).first()
    if target is not None:
        others = now.loads().where((F.col("load_id") != load_id) & (F.col("table_name") == STAGING))
        order = others.select("load_id", F.col("commit_number").alias("load_order"), "as_of")
        extracts = now.loaded(STAGING).join(F.broadcast(order), "load_id")
        before = Warehouse(now.spark, now.root, now.base, until=0)
        years = [r.year for r in order.select(F.year("as_of").alias("year")).distinct().collect()]
        days = before.table(DIM_TIME)
        for year in sorted(years):
            days = loads.load_dim_time(days, *loads.calendar_year_of(f"{year}-01-01"))
        new = {DIM_EMPLOYEE: loads.replayed_employees(before.table(DIM_EMPLOYEE), extracts), DIM_TIME: days}
        attempts = write_attempt(now.root, load_id, uuid.uuid4().hex[:12], new)
        commit(now, load_id, target.as_of, attempts, taken_back=True)
    return now.rows_by_day()
