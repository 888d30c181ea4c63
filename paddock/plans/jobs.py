"""Runnable warehouse jobs over a folder of source tables.

Each job writes its tables under a fresh folder below the session's checkpoint root (shared
storage named by ``spark.checkpoint.dir``) and returns a small report DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import clean_text
from paddock.operators.parallel import run_all
from paddock.plans import loads
from paddock.plans.facts import BASIC_LAPS_SQL, BASIC_PIT_STOPS_SQL, BASIC_QUALIFYING_SQL, FACT_RESULT_BASIC_SQL
from paddock.plans.quality import reference_violations, unique_key_violations
from paddock.session import new_work_dir
from paddock.sources import SOURCE_SCHEMAS, SOURCE_TABLES, Sources, read_sources
from paddock.sources.files import stage_csv as stage_csv_text
from paddock.sources.jdbc import load_tables, read_partitioned

# Batch start used when a run is not given one.
DEFAULT_BATCH_START = dt.datetime(2025, 1, 1, 0, 0, 0)


def load_basic_star(spark: SparkSession, folder: str) -> DataFrame:
    """Full reload of the basic star; rows of every table after the load."""
    src = read_sources(spark, folder)
    return loads.basic_star_counts(spark, src, new_work_dir(spark, "basic-star"))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each basic fact's loaded rows against its source table's rows, with a verdict."""
    src = read_sources(spark, folder)
    loaded = loads.load_basic_star(spark, src, new_work_dir(spark, "basic-star"))
    return loads.reconcile_counts(spark, src, loaded)


def _enriched(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], str]:
    root = new_work_dir(spark, "enriched-star")
    return loads.load_enriched_star(spark, read_sources(spark, folder), f"{root}/tables"), root


def embedded_database_url(name: str) -> str:
    """An in-memory database living inside this Spark process (no server, no port)."""
    if not SparkSession.active().sparkContext.master.startswith("local"):
        raise ValueError("other executors can't reach a database inside one process: name a shared one")
    return f"jdbc:derby:memory:{name};create=true"


def load_enriched_star(spark: SparkSession, folder: str, database_url: str | None = None) -> DataFrame:
    """Full rebuild of the enriched star, then CSV export and bulk load of every table;
    rows of every table."""
    tables, root = _enriched(spark, folder)
    loads.export_tables(spark, tables, f"{root}/csv")
    loads.bulk_load(spark, tables, database_url or embedded_database_url(f"star_{uuid.uuid4().hex[:8]}"))
    return spark.createDataFrame([(n, df.count()) for n, df in tables.items()], "table_name string, rows bigint")


def export_warehouse_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched-star table as a CSV folder with a header; rows written per table."""
    tables, root = _enriched(spark, folder)
    return loads.export_tables(spark, tables, f"{root}/csv")


def write_warehouse_database(spark: SparkSession, folder: str, database_url: str | None = None) -> DataFrame:
    """Bulk-insert the enriched star into a database (dimensions first, 20,000-row batches)
    and read every table back; rows read back per table."""
    tables, _ = _enriched(spark, folder)
    url = database_url or embedded_database_url(f"star_{uuid.uuid4().hex[:8]}")
    loads.bulk_load(spark, tables, url)
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_url = url.replace(";create=true", "")
    counts = run_all({name: (lambda name=name, df=df: read_partitioned(spark, read_url, name, df.columns[0],
                                                                       parallel).count())
                      for name, df in tables.items()})
    return spark.createDataFrame([(name, counts[name]) for name in tables], "table_name string, rows_read_back bigint")


def reload_database(spark: SparkSession, src: Sources, url: str, root: str,
                    after_table: Callable[[str], None] | None = None) -> None:
    """Build the enriched star and put it in place of the one in a database, all tables at once.

    If the load breaks off, every table there stays as it was.
    """
    tables = loads.load_enriched_star(spark, src, root)
    load_tables(tables, url, replace=True, together=True, after_table=after_table)


def load_incremental_warehouse(spark: SparkSession, folder: str,
                               now: dt.datetime = DEFAULT_BATCH_START) -> DataFrame:
    """One audited incremental load into an empty warehouse; the run's audit row."""
    src = read_sources(spark, folder)
    return loads.load_incremental(spark, src, new_work_dir(spark, "incremental"), now)


def load_report(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_BATCH_START) -> DataFrame:
    """Rows of every warehouse table after one incremental load into an empty warehouse."""
    src = read_sources(spark, folder)
    root = new_work_dir(spark, "incremental")
    loads.load_incremental(spark, src, root, now)
    return loads.Warehouse(spark, root).counts()


# ---------------------------------------------------------------- cleaning


def clean_table(df: DataFrame) -> DataFrame:
    """Trim text, make null tokens null; other columns keep their type."""
    return df.select(*[clean_text(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows and null values per column in one aggregation."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return agg.select(F.lit(table).alias("table_name"), F.col("_rows").cast("long").alias("rows"),
                      F.explode(cells).alias("c")).select("table_name", "c.column_name", "rows", "c.nulls")


def clean_source_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write one cleaned, typed table per source and report nulls per column.

    Keys are checked on the typed tables; what breaks them is written beside the tables, as
    ``repeated_keys`` and ``orphan_references``.
    """
    src = read_sources(spark, folder)
    root = root or new_work_dir(spark, "typed-sources")

    def clean(name: str) -> DataFrame:
        path = f"{root}/{name}"
        clean_table(src.table(name)).write.parquet(path)
        return spark.read.parquet(path)

    typed = run_all({name: (lambda name=name: clean(name)) for name in SOURCE_TABLES})
    cleaned = src.replace(**typed)
    run_all({
        "repeated_keys": lambda: unique_key_violations(cleaned).write.parquet(f"{root}/repeated_keys"),
        "orphan_references": lambda: reference_violations(cleaned).write.parquet(f"{root}/orphan_references"),
    })
    return reduce(DataFrame.unionByName, (null_profile(typed[name], name) for name in SOURCE_TABLES))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_BASIC_STANDINGS_SQL = """SELECT s.* FROM driver_standings s JOIN races ra ON s.race_id = ra.race_id
WHERE s.driver_id IN (SELECT driver_id FROM drivers)"""

_BASIC_FACT_COUNTS = {
    "fact_race_result": f"SELECT count(*) FROM ({FACT_RESULT_BASIC_SQL})",
    "fact_qualifying": f"SELECT count(*) FROM ({BASIC_QUALIFYING_SQL})",
    "fact_lap_time": f"SELECT count(*) FROM ({BASIC_LAPS_SQL})",
    "fact_pit_stop": f"SELECT count(*) FROM ({BASIC_PIT_STOPS_SQL})",
    "fact_driver_standing": f"SELECT count(*) FROM ({_BASIC_STANDINGS_SQL})",
}

LOAD_BASIC_STAR_SQL = "\nUNION ALL\n".join([
    "SELECT 'dim_date' AS table_name, CAST(DATE '2024-12-31' - DATE '1950-01-01' + 1 AS BIGINT) AS rows",
    "SELECT 'dim_race', count(*) FROM races",
    "SELECT 'dim_circuit', count(*) FROM circuits",
    "SELECT 'dim_driver', count(*) FROM drivers",
    "SELECT 'dim_constructor', count(*) FROM constructors",
    "SELECT 'dim_status', count(*) FROM finish_statuses",
    *[f"SELECT '{name}', ({sql})" for name, sql in _BASIC_FACT_COUNTS.items()],
])

RECONCILE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fact}' AS fact_table, '{source}' AS source_table, (SELECT count(*) FROM {source}) AS source_rows, "
    f"({_BASIC_FACT_COUNTS[fact]}) AS loaded_rows, "
    f"CASE WHEN (SELECT count(*) FROM {source}) = ({_BASIC_FACT_COUNTS[fact]}) THEN 'OK' ELSE 'MISMATCH' END AS verdict"
    for fact, source in loads.RECONCILE_PAIRS)

_ENRICHED_COUNTS = [
    ("dim_date", "SELECT CAST(make_date(year(max(date)), 12, 31) - make_date(year(min(date)), 1, 1) + 1 AS BIGINT) "
                 "FROM races"),
    ("dim_circuit", "SELECT count(*) FROM circuits"),
    ("dim_race", "SELECT count(*) FROM races"),
    ("dim_driver", "SELECT count(*) FROM drivers"),
    ("dim_constructor", "SELECT count(*) FROM constructors"),
    ("dim_status", "SELECT count(*) FROM finish_statuses"),
    ("dim_session_type", "SELECT 2"),
    ("fact_result", "SELECT (SELECT count(*) FROM results) + (SELECT count(*) FROM sprint_results)"),
    ("fact_qualifying", "SELECT count(*) FROM qualifying"),
    ("fact_lap_time", "SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)"),
    ("fact_pit_stop", "SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)"),
    ("fact_driver_standing", "SELECT count(*) FROM driver_standings"),
    ("fact_constructor_standing", "SELECT count(*) FROM constructor_standings"),
]

LOAD_ENRICHED_STAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(({q}) AS BIGINT) AS rows" for n, q in _ENRICHED_COUNTS)
EXPORT_WAREHOUSE_CSV_SQL = LOAD_ENRICHED_STAR_SQL.replace("AS rows", "AS rows_written")
WRITE_WAREHOUSE_DATABASE_SQL = LOAD_ENRICHED_STAR_SQL.replace("AS rows", "AS rows_read_back")

LOAD_REPORT_SQL = "\nUNION ALL\n".join([
    "SELECT 'dim_date' AS table_name, CAST(DATE '2030-12-31' - DATE '1950-01-01' + 1 AS BIGINT) AS rows",
    "SELECT 'dim_circuit', count(*) + 1 FROM circuits",
    "SELECT 'dim_race', count(*) + 1 FROM races",
    "SELECT 'dim_driver', count(*) + 1 FROM drivers",
    "SELECT 'dim_constructor', count(*) + 1 FROM constructors",
    "SELECT 'dim_status', count(*) + 1 FROM finish_statuses",
    "SELECT 'fact_race_result', (SELECT count(*) FROM results) + (SELECT count(*) FROM sprint_results)",
    "SELECT 'fact_qualifying', count(*) FROM qualifying",
    "SELECT 'fact_lap_time', count(*) FROM (SELECT DISTINCT * FROM lap_times)",
    "SELECT 'fact_pit_stop', count(*) FROM (SELECT DISTINCT * FROM pit_stops)",
    "SELECT 'fact_driver_standing', count(*) FROM driver_standings",
    "SELECT 'fact_constructor_standing', count(*) FROM constructor_standings",
    "SELECT 'fact_race_weekend', count(*) FROM races",
])


def _null_sql(table: str, column: str, text: bool) -> str:
    cond = (f"{column} IS NULL OR trim({column}) IN ('\\N', '')" if text else f"{column} IS NULL")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {cond}) AS nulls FROM {table}")


def _columns(table: str) -> list[tuple[str, bool]]:
    """(column, is text) pairs of a source table's declared schema, in order."""
    out = []
    for part in SOURCE_SCHEMAS[table].replace("decimal(9,5)", "decimal").replace("decimal(6,2)", "decimal").replace(
            "decimal(7,3)", "decimal").split(","):
        name, kind = part.split()
        out.append((name, kind == "string"))
    return out


CLEAN_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    _null_sql(t, c, text) for t in SOURCE_TABLES for c, text in _columns(t))


# ---------------------------------------------------------------- landing and extracts


def stage_source_files(spark: SparkSession, csv_folder: str, staging_root: str) -> DataFrame:
    """Land every source CSV file (``<csv_folder>/<table>``) as an all-text staging table.

    Values are kept exactly as written; a file whose header differs from the table's declared
    columns fails the job. Returns rows and columns staged per table.
    """
    def stage(name: str) -> tuple[str, int, int]:
        columns = [c for c, _ in _columns(name)]
        staged = stage_csv_text(spark, f"{csv_folder}/{name}", columns)
        staged.write.mode("errorifexists").parquet(f"{staging_root}/{name}")
        return name, spark.read.parquet(f"{staging_root}/{name}").count(), len(columns)

    staged = run_all({name: (lambda name=name: stage(name)) for name in SOURCE_TABLES})
    return spark.createDataFrame([staged[n] for n in SOURCE_TABLES],
                                 "table_name string, rows_staged bigint, columns int")


def extract_sources(spark: SparkSession, url: str, extract_root: str,
                    queries: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Extract every source table, and each named source query, from a database with parallel
    range reads on a numeric column; land them as Parquet and report the rows read.

    ``queries`` maps a name to (SQL text, numeric column to split on).
    """
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources = [(name, name, _columns(name)[0][0]) for name in SOURCE_TABLES]
    sources += [(name, f"({sql})", column) for name, (sql, column) in (queries or {}).items()]
    def extract(name: str, source: str, column: str) -> tuple[str, int]:
        read_partitioned(spark, url, source, column, parallel).write.mode("errorifexists").parquet(
            f"{extract_root}/{name}")
        return name, spark.read.parquet(f"{extract_root}/{name}").count()

    done = run_all({name: (lambda n=name, s=source, c=column: extract(n, s, c)) for name, source, column in sources})
    return spark.createDataFrame([done[name] for name, _, _ in sources], "source_name string, rows_read bigint")


# Results of races from 2000 on, as the source system's query.
RESULTS_SINCE_2000 = ('SELECT r.* FROM results r JOIN races ra ON r."race_id" = ra."race_id" '
                      'WHERE ra."year" >= 2000')
