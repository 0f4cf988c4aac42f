"""Transactional ingestion: clean the exports, load typed tables, publish KPI views.

``ingest_transactional`` is the whole pipeline.  The other functions are its steps,
each usable on its own.  Loads always replace the whole previous table (static
overwrite), so day partitions missing from the new input disappear too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators.cleaning import (
    CUSTOMER_COLUMNS, VISIT_COLUMNS, clean_customers, clean_visits,
)
from carelens.operators.conform import map_app_events, type_customers, type_visits
from carelens.plans.layout import Store, run_store
from carelens.sources.raw import read_json_records
from carelens.sources.staging import read_raw_csv, read_staging_csv, write_staging_csv
from carelens.sources.tables import (
    APP_EVENTS, CUSTOMERS, VISITS, WHOLE_LOAD, read_table, without_day, write_clustered,
    write_day_partitioned,
)
from carelens.session import use_utc

# Names of the published KPI views.
RECURRENCE_VIEW = "v_kpi_recurrencia_30d"
SEGMENT_VIEW = "v_kpi_valor_por_segmento"
LATENCY_VIEW = "v_kpi_latencia_plataforma"


# -- in-memory forms of the loaded tables ------------------------------------------

def typed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits as the load produces them, computed from the raw table without writing."""
    use_utc(spark)
    return type_visits(clean_visits(read_table(spark, tables_dir, VISITS)))


def typed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers as the load produces them, computed from the raw table without writing."""
    use_utc(spark)
    return type_customers(clean_customers(read_table(spark, tables_dir, CUSTOMERS)))


def mapped_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App events as the load produces them, computed from the raw table without writing."""
    use_utc(spark)
    return map_app_events(read_table(spark, tables_dir, APP_EVENTS))


# -- steps ---------------------------------------------------------------------------

def stage_visits(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Write the cleaned visit export as CSV and return it read back."""
    use_utc(spark)
    write_staging_csv(clean_visits(read_table(spark, tables_dir, VISITS)), store.visits_staging)
    return read_staging_csv(spark, store.visits_staging, VISIT_COLUMNS)


def stage_customers(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Write the cleaned customer export as CSV and return it read back."""
    write_staging_csv(clean_customers(read_table(spark, tables_dir, CUSTOMERS)),
                      store.customers_staging)
    return read_staging_csv(spark, store.customers_staging, CUSTOMER_COLUMNS)


def load_visits_table(spark: SparkSession, staged_visits: DataFrame, store: Store) -> DataFrame:
    """Replace the visits table: partitioned by visit day, clustered by customer, status."""
    use_utc(spark)
    write_day_partitioned(type_visits(staged_visits), store.visits, "fecha_atencion",
                          ["id_cliente", "estado"], ["id_atencion"])
    return without_day(spark.read.parquet(store.visits))


def load_customers_table(spark: SparkSession, staged_customers: DataFrame,
                         store: Store) -> DataFrame:
    """Replace the customers table, sorted by city and segment."""
    use_utc(spark)
    write_clustered(type_customers(staged_customers), store.customers,
                    ["ciudad", "segmento"], ["id_cliente"])
    return spark.read.parquet(store.customers)


def load_app_events_table(spark: SparkSession, raw_events: DataFrame, store: Store) -> DataFrame:
    """Replace the app events table: partitioned by event day, clustered by name, customer."""
    use_utc(spark)
    write_day_partitioned(map_app_events(raw_events), store.app_events, "fecha_evento",
                          ["event_name", "id_cliente"], ["event_id"], batch=WHOLE_LOAD)
    return without_day(spark.read.parquet(store.app_events))


def _views_sql(store: Store) -> dict[str, str]:
    """View definitions over the stored tables.

    Views are SQL text over the table folders, so each query of a view lists the
    folder again and follows later reloads without being published again.
    """
    visits = f"parquet.`{store.visits}`"
    customers = f"parquet.`{store.customers}`"
    events = f"parquet.`{store.app_events}`"
    strip = r"regexp_replace(v.estado, '\\A[\\p{Z}\\t-\\r\\x{1c}-\\x{1f}\\x{85}]+|[\\p{Z}\\t-\\r\\x{1c}-\\x{1f}\\x{85}]+\\z', '')"
    return {
        RECURRENCE_VIEW: f"""
            WITH day_counts AS (
              SELECT id_cliente AS customer, to_date(fecha_proceso) AS day, count(*) AS day_visits
              FROM {visits}
              WHERE id_cliente IS NOT NULL AND fecha_proceso IS NOT NULL
              GROUP BY id_cliente, to_date(fecha_proceso)),
            trailing AS (
              SELECT day, sum(day_visits) OVER (
                PARTITION BY customer ORDER BY unix_date(day)
                RANGE BETWEEN 30 PRECEDING AND CURRENT ROW) AS window_visits
              FROM day_counts)
            SELECT CAST(day AS TIMESTAMP) AS fecha_proceso,
                   count(*) AS clientes_recurrentes_30d
            FROM trailing WHERE window_visits >= 2
            GROUP BY day""",
        SEGMENT_VIEW: f"""
            WITH per_customer AS (
              SELECT v.id_cliente, count(*) AS n_visits, sum(v.valor_facturado) AS billed
              FROM {visits} v
              WHERE {strip} = 'COMPLETADO'
              GROUP BY v.id_cliente)
            SELECT c.segmento, c.ciudad, sum(p.billed) AS total_facturado,
                   CAST(sum(CASE WHEN c.score_crediticio IS NOT NULL
                                 THEN p.n_visits * c.score_crediticio END) AS DOUBLE)
                   / sum(CASE WHEN c.score_crediticio IS NOT NULL THEN p.n_visits END)
                   AS promedio_score_crediticio
            FROM per_customer p JOIN {customers} c ON p.id_cliente = c.id_cliente
            GROUP BY c.segmento, c.ciudad""",
        LATENCY_VIEW: f"""
            SELECT plataforma, event_name, avg(latencia_ms) AS latencia_promedio,
                   count(*) AS volumen_eventos
            FROM {events}
            GROUP BY plataforma, event_name""",
    }


def register_views(spark: SparkSession, store: Store) -> list[str]:
    """Register the three KPI views over the store's tables; return their names."""
    use_utc(spark)
    views = _views_sql(store)
    for name, body in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
    return list(views)


def publish_views(spark: SparkSession, store: Store) -> DataFrame:
    """Register the three KPI views and return their row counts."""
    counts = [(name, spark.table(name).count()) for name in register_views(spark, store)]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


# -- whole pipeline ------------------------------------------------------------------

def ingest_frames(spark: SparkSession, raw_visits: DataFrame, raw_customers: DataFrame,
                  raw_events: DataFrame, store: Store) -> DataFrame:
    """Clean, stage, load the three tables and publish the views; one row per table.

    A strict time that fails to parse fails the run before any table is replaced, so
    the published tables and views keep their old rows.
    """
    use_utc(spark)
    for typed in (type_visits(clean_visits(raw_visits)),
                  type_customers(clean_customers(raw_customers))):
        typed.write.format("noop").mode("overwrite").save()
    write_staging_csv(clean_visits(raw_visits), store.visits_staging)
    write_staging_csv(clean_customers(raw_customers), store.customers_staging)
    visits = load_visits_table(
        spark, read_staging_csv(spark, store.visits_staging, VISIT_COLUMNS), store)
    customers = load_customers_table(
        spark, read_staging_csv(spark, store.customers_staging, CUSTOMER_COLUMNS), store)
    events = load_app_events_table(spark, raw_events, store)
    register_views(spark, store)
    rows = [("visits", visits.count()), ("customers", customers.count()),
            ("app_events", events.count())]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def run_ingestion(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """The whole ingestion from the input tables in ``tables_dir``.

    Every input is read before anything is written, so a missing table fails the run
    without a partial load.
    """
    use_utc(spark)
    raw_visits = read_table(spark, tables_dir, VISITS)
    raw_customers = read_table(spark, tables_dir, CUSTOMERS)
    raw_events = read_table(spark, tables_dir, APP_EVENTS)
    return ingest_frames(spark, raw_visits, raw_customers, raw_events, store)


def ingest_exports(spark: SparkSession, visits_csv: str, customers_csv: str,
                   events_json: str, store: Store) -> DataFrame:
    """The whole ingestion from raw export files: visit and customer CSV files with a
    header, and app-event JSON record arrays (a missing or empty events export loads
    no events)."""
    raw_visits = read_raw_csv(spark, visits_csv)
    raw_customers = read_raw_csv(spark, customers_csv)
    raw_events = read_json_records(spark, events_json)
    return ingest_frames(spark, raw_visits, raw_customers, raw_events, store)


# -- registered jobs over a folder of input tables -----------------------------------

def clean_visits_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned visit export, written as a staging CSV and read back."""
    return stage_visits(spark, tables_dir, run_store(spark, "clean_visits_file"))


def clean_customers_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer export, written as a staging CSV and read back."""
    use_utc(spark)
    return stage_customers(spark, tables_dir, run_store(spark, "clean_customers_file"))


def load_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded visits table of a fresh store."""
    store = run_store(spark, "load_visits")
    return load_visits_table(spark, clean_visits(read_table(spark, tables_dir, VISITS)), store)


def load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded customers table of a fresh store."""
    store = run_store(spark, "load_customers")
    return load_customers_table(
        spark, clean_customers(read_table(spark, tables_dir, CUSTOMERS)), store)


def load_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded app events table of a fresh store."""
    store = run_store(spark, "load_app_events")
    return load_app_events_table(spark, read_table(spark, tables_dir, APP_EVENTS), store)


def ingest_transactional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingestion into a fresh store; rows loaded per table."""
    return run_ingestion(spark, tables_dir, run_store(spark, "ingest_transactional"))


def publish_kpi_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest into a fresh store and publish the three views; rows per view."""
    store = run_store(spark, "publish_kpi_views")
    run_ingestion(spark, tables_dir, store)
    return publish_views(spark, store)

