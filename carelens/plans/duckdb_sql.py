"""The jobs' results stated in DuckDB SQL, over the raw input tables as views by name.

Each constant computes, independently of Spark, what one job returns; the test
suite runs both and compares.  They are written the direct way (per-row windows,
cross joins of small test tables), not the way the jobs scale.
"""

from __future__ import annotations

_MISSING = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
            "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
            "'nan', 'null'")


def _present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN ({_MISSING}))"


def _upper(col: str) -> str:
    # Full case mapping turns the sharp s into SS.
    return f"upper(replace({col}, 'ß', 'SS'))"


def _number(col: str) -> str:
    pattern = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
    return (f"CASE WHEN regexp_matches({col}, '{pattern}') "
            f"THEN TRY_CAST(regexp_extract({col}, '{pattern}', 1) AS DOUBLE) END")


_STRIP = r"'\A[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+\z'"

COMPLETED_VISIT = f"regexp_replace(estado, {_STRIP}, '', 'g') = 'COMPLETADO'"

_VISIT_COLS = ["id_atencion", "id_cliente", "documento_cliente", "fecha_atencion",
               "fecha_proceso", "valor_facturado", "estado", "codigo_cups", "canal_ingreso",
               "json_detalle"]
_CUSTOMER_COLS = ["id_cliente", "documento", "fecha_registro", "segmento", "ciudad",
                  "score_crediticio"]

CLEAN_VISITS_TEXT = (
    "SELECT " + ", ".join(f"{_upper(c)} AS {c}" for c in _VISIT_COLS)
    + " FROM visits WHERE " + " AND ".join(_present(c) for c in _VISIT_COLS))

CLEAN_CUSTOMERS_TEXT = (
    "SELECT " + ", ".join(f"{_upper(c)} AS {c}" for c in _CUSTOMER_COLS)
    + " FROM customers WHERE " + " AND ".join(_present(c) for c in _CUSTOMER_COLS))

CLEAN_VISITS_FILE_SQL = f"""
SELECT id_atencion, id_cliente, documento_cliente, fecha_atencion,
       strftime(strptime(fecha_proceso, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS fecha_proceso,
       valor_facturado, estado, codigo_cups, canal_ingreso, json_detalle
FROM ({CLEAN_VISITS_TEXT})
"""

CLEAN_CUSTOMERS_FILE_SQL = CLEAN_CUSTOMERS_TEXT

LOADED_VISITS_SQL = f"""
SELECT id_atencion, id_cliente, documento_cliente,
       strptime(fecha_atencion, '%Y-%m-%d %H:%M:%S') AS fecha_atencion,
       CAST(CAST(strptime(fecha_proceso, '%Y-%m-%d %H:%M:%S') AS DATE) AS TIMESTAMP)
         AS fecha_proceso,
       {_number('valor_facturado')} AS valor_facturado,
       estado, codigo_cups, canal_ingreso, json_detalle
FROM ({CLEAN_VISITS_TEXT})
"""

LOADED_CUSTOMERS_SQL = f"""
SELECT id_cliente, documento,
       strptime(fecha_registro, '%Y-%m-%d %H:%M:%S') AS fecha_registro,
       segmento, ciudad,
       CASE WHEN s = floor(s) AND abs(s) < 9e18 THEN CAST(s AS BIGINT) END AS score_crediticio
FROM (SELECT *, {_number('score_crediticio')} AS s FROM ({CLEAN_CUSTOMERS_TEXT}))
"""

LOADED_APP_EVENTS_SQL = f"""
SELECT id_evento AS event_id, id_cliente, tipo_evento AS event_name, plataforma,
       CASE WHEN regexp_matches("timestamp",
                 '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$')
            THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') END AS fecha_evento,
       version_app, metadata.ip AS ip_origen,
       {_number('latencia_ms')} AS latencia_ms
FROM app_events
"""

RECURRENCE_30D_SQL = f"""
WITH v AS ({LOADED_VISITS_SQL}),
w AS (
  SELECT id_cliente, fecha_proceso,
         count(*) OVER (PARTITION BY id_cliente ORDER BY CAST(fecha_proceso AS DATE)
                        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS n
  FROM v WHERE id_cliente IS NOT NULL AND fecha_proceso IS NOT NULL)
SELECT fecha_proceso, count(DISTINCT id_cliente) AS clientes_recurrentes_30d
FROM w WHERE n >= 2 GROUP BY fecha_proceso ORDER BY fecha_proceso
"""

TRAILING_VISIT_COUNT_SQL = f"""
WITH v AS ({LOADED_VISITS_SQL})
SELECT id_atencion, id_cliente, fecha_proceso,
       count(*) OVER (PARTITION BY id_cliente ORDER BY CAST(fecha_proceso AS DATE)
                      RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS atenciones_30d
FROM v
"""

RECURRENCE_RATE_30D_SQL = f"""
WITH v AS ({LOADED_VISITS_SQL}),
w AS (
  SELECT id_cliente, fecha_proceso,
         count(*) OVER (PARTITION BY id_cliente ORDER BY CAST(fecha_proceso AS DATE)
                        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS n
  FROM v WHERE id_cliente IS NOT NULL)
SELECT fecha_proceso, count(DISTINCT id_cliente) AS clientes_activos,
       count(DISTINCT id_cliente) FILTER (WHERE n >= 2) AS clientes_recurrentes_30d,
       100.0 * count(DISTINCT id_cliente) FILTER (WHERE n >= 2) / count(DISTINCT id_cliente)
         AS tasa_recurrencia
FROM w GROUP BY fecha_proceso ORDER BY fecha_proceso
"""

RECURRENCE_BY_SEGMENT_SQL = f"""
WITH v AS (SELECT id_cliente, fecha_proceso FROM ({LOADED_VISITS_SQL})),
recurrent AS (
  SELECT DISTINCT a.id_cliente, a.fecha_proceso FROM v a
  WHERE (SELECT count(*) FROM v b WHERE b.id_cliente = a.id_cliente
         AND b.fecha_proceso BETWEEN a.fecha_proceso - INTERVAL 30 DAY AND a.fecha_proceso) >= 2)
SELECT fecha_proceso, segmento, ciudad,
       count(DISTINCT r.id_cliente) AS clientes_recurrentes_30d
FROM recurrent r JOIN ({LOADED_CUSTOMERS_SQL}) c ON c.id_cliente = r.id_cliente
GROUP BY ALL
"""

SEGMENT_VALUE_SQL = f"""
WITH v AS ({LOADED_VISITS_SQL}), c AS ({LOADED_CUSTOMERS_SQL})
SELECT c.segmento, c.ciudad, sum(v.valor_facturado) AS total_facturado,
       avg(c.score_crediticio) AS promedio_score_crediticio
FROM v JOIN c ON v.id_cliente = c.id_cliente
WHERE regexp_replace(v.estado, {_STRIP}, '', 'g') = 'COMPLETADO'
GROUP BY c.segmento, c.ciudad ORDER BY c.segmento, c.ciudad
"""

PLATFORM_LATENCY_SQL = f"""
SELECT plataforma, event_name, avg(latencia_ms) AS latencia_promedio,
       count(*) AS volumen_eventos
FROM ({LOADED_APP_EVENTS_SQL})
GROUP BY plataforma, event_name
ORDER BY latencia_promedio DESC NULLS LAST, plataforma NULLS FIRST, event_name NULLS FIRST
"""

JSON_LATENCY_BY_CHANNEL_SQL = f"""
WITH j AS (
  SELECT canal_ingreso,
         CASE WHEN json_valid(json_detalle) AND json_type(json_detalle) = 'OBJECT' THEN
           CASE WHEN json_type(json_detalle, '$.latencia_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(json_detalle, '$.latencia_ms') AS DOUBLE)
                WHEN json_type(json_detalle, '$.latencia_ms') = 'VARCHAR'
                  THEN {_number("json_extract_string(json_detalle, '$.latencia_ms')")}
           END
         END AS latency
  FROM visits)
SELECT canal_ingreso, avg(latency) AS latencia_promedio
FROM j GROUP BY canal_ingreso ORDER BY canal_ingreso NULLS FIRST
"""

MATCH_CHECK_SQL = f"""
WITH v AS ({LOADED_VISITS_SQL}), c AS ({LOADED_CUSTOMERS_SQL}),
m AS (SELECT v.id_cliente, v.id_cliente IN (SELECT id_cliente FROM c
                                            WHERE id_cliente IS NOT NULL) AS found FROM v)
SELECT count(*) AS visits, count(*) FILTER (WHERE found) AS matched,
       count(*) FILTER (WHERE NOT found OR found IS NULL) AS unmatched,
       count(DISTINCT id_cliente) FILTER (WHERE NOT found OR found IS NULL) AS unmatched_ids
FROM m
"""

MASKED_CUSTOMERS_SQL = f"""
SELECT id_cliente, sha256('carelens/identity-document/v1' || chr(0) || documento)
         AS documento_mask,
       fecha_registro, segmento, ciudad, score_crediticio
FROM ({LOADED_CUSTOMERS_SQL})
"""

INGEST_COUNTS_SQL = f"""
SELECT 'visits' AS table_name, count(*) AS rows_loaded FROM ({LOADED_VISITS_SQL})
UNION ALL SELECT 'customers', count(*) FROM ({LOADED_CUSTOMERS_SQL})
UNION ALL SELECT 'app_events', count(*) FROM app_events
"""

VIEW_COUNTS_SQL = f"""
SELECT 'v_kpi_recurrencia_30d' AS view_name, count(*) AS row_count FROM ({RECURRENCE_30D_SQL})
UNION ALL SELECT 'v_kpi_valor_por_segmento', count(*) FROM ({SEGMENT_VALUE_SQL})
UNION ALL SELECT 'v_kpi_latencia_plataforma', count(*) FROM ({PLATFORM_LATENCY_SQL})
"""

ENRICHED_VISITS_SQL = f"""
SELECT v.id_atencion, v.id_cliente, v.documento_cliente, v.fecha_atencion, v.fecha_proceso,
       v.valor_facturado, v.estado, v.codigo_cups, v.canal_ingreso, v.json_detalle,
       c.documento, c.fecha_registro, c.segmento, c.ciudad, c.score_crediticio
FROM ({CLEAN_VISITS_TEXT}) v LEFT JOIN ({CLEAN_CUSTOMERS_TEXT}) c ON v.id_cliente = c.id_cliente
"""

BOUNDED_VISITS_SQL = f"""
SELECT * FROM ({LOADED_VISITS_SQL})
WHERE CAST(fecha_atencion AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
"""

RETAINED_VISITS_SQL = f"""
SELECT * FROM ({LOADED_VISITS_SQL})
WHERE CAST(fecha_atencion AS DATE) >= DATE '2024-06-30'
"""

LATEST_LATENCY_SQL = """
SELECT CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(round(CAST(arg_max(latency_ms, (started_at, request_id)) AS DECIMAL(38, 10)), 2) AS DOUBLE)
       END AS last_latency_ms,
       strftime(max(started_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS updated_at
FROM api_requests
"""

_CLAMPED = "least(greatest(coalesce(latency_ms, 0.0), 0.0), 2000.0)"

LATENCY_BANDS_SQL = f"""
SELECT request_id,
       CAST(round(CAST({_CLAMPED} AS DECIMAL(38, 10)), 1) AS DOUBLE) AS gauge_ms,
       CASE WHEN {_CLAMPED} <= 300 THEN 'excellent'
            WHEN {_CLAMPED} <= 800 THEN 'acceptable' ELSE 'critical' END AS band
FROM api_requests
"""

GAUGE_BY_ENDPOINT_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint
                               ORDER BY started_at DESC, request_id DESC) AS rn
  FROM api_requests)
SELECT endpoint,
       CAST(round(CAST(latency_ms AS DECIMAL(38, 10)), 2) AS DOUBLE) AS last_latency_ms,
       strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
       CAST(round(CAST({_CLAMPED} AS DECIMAL(38, 10)), 1) AS DOUBLE) AS gauge_ms,
       CASE WHEN {_CLAMPED} <= 300 THEN 'excellent'
            WHEN {_CLAMPED} <= 800 THEN 'acceptable' ELSE 'critical' END AS band
FROM latest WHERE rn = 1 ORDER BY endpoint
"""

VALID_QUESTIONS_SQL = """
SELECT question_id, coalesce(length(pregunta) BETWEEN 1 AND 2000, false) AS is_valid
FROM questions
"""

MARKDOWN_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS archivo,
       regexp_replace(texto, '\\r\\n?', chr(10), 'g') AS texto
FROM kb_files WHERE suffix(path, '.md')
"""


def _chunks_sql(source: str, keys: str) -> str:
    return f"""
WITH w AS (
  SELECT {keys}, s,
         regexp_replace(substring(t, s + 1, 500), {_STRIP}, '', 'g') AS texto
  FROM (SELECT {keys}, t, unnest(generate_series(0, length(t) - 1, 450)) AS s
        FROM ({source}) WHERE length(t) > 0))
SELECT {keys}, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY s) AS INTEGER) AS fragmento,
       texto
FROM w WHERE texto <> ''
"""


KB_CHUNKS_SQL = _chunks_sql(
    f"SELECT path, archivo, texto AS t FROM ({MARKDOWN_FILES_SQL})", "path, archivo")

INDEX_FRESHNESS_SQL = f"""
WITH old AS ({KB_CHUNKS_SQL.replace("kb_files", "kb_files_before")}), new AS ({KB_CHUNKS_SQL}),
paths AS (SELECT path FROM old UNION SELECT path FROM kb_files WHERE path LIKE '%.md')
SELECT path, (SELECT count(*) FROM old WHERE old.path = p.path) AS stored_chunks,
       (SELECT count(*) FROM new WHERE new.path = p.path) AS current_chunks,
       NOT EXISTS (SELECT 1 FROM old FULL JOIN new USING (path, fragmento)
                   WHERE path = p.path AND old.texto IS DISTINCT FROM new.texto) AS is_fresh
FROM paths p
"""

CORPUS_CHUNKS_SQL = _chunks_sql(
    "SELECT doc_id, regexp_replace(text, '\\r\\n?', chr(10), 'g') AS t FROM documents",
    "doc_id")

TOKENS_SQL = """
SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]+') AS tokens
FROM documents
"""

CORPUS_VOCABULARY_SQL = """
WITH occ AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]+')) AS token,
         unnest(range(1, len(regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]+')) + 1))
           AS tpos
  FROM documents),
first AS (SELECT token, min((doc_id, tpos)) AS f FROM occ GROUP BY token)
SELECT '<unk>' AS token, CAST(0 AS BIGINT) AS token_id
UNION ALL
SELECT token, row_number() OVER (ORDER BY f) AS token_id FROM first
"""

ENCODED_BENCHMARK_SQL = f"""
WITH vocab AS ({CORPUS_VOCABULARY_SQL}),
occ AS (
  SELECT item_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\\p{{L}}\\p{{N}}_]+')) AS token,
         unnest(range(1, len(regexp_extract_all(lower(coalesce(text, '')), '[\\p{{L}}\\p{{N}}_]+')) + 1))
           AS tpos
  FROM benchmark)
SELECT b.item_id,
       coalesce((SELECT list(coalesce(v.token_id, 0) ORDER BY o.tpos)
                 FROM occ o LEFT JOIN vocab v ON o.token = v.token
                 WHERE o.item_id = b.item_id), []::BIGINT[]) AS token_ids
FROM benchmark b
"""

_SQ_DIST = ("list_sum(list_transform(range(1, len(q.embedding) + 1), "
            "lambda i: (CAST(q.embedding[i] AS DOUBLE) - CAST(c.embedding[i] AS DOUBLE)) ** 2))")

KNN_EXACT_SQL = f"""
WITH ok AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0),
d AS (
  SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id, {_SQ_DIST} AS distance
  FROM ok q JOIN ok c ON q.vec_id <> c.vec_id AND len(q.embedding) = len(c.embedding)),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)
                 AS INTEGER) AS rank
  FROM d)
SELECT query_id, rank, neighbor_id, distance FROM r WHERE rank <= 5
"""

KNN_WITHIN_LIMIT_SQL = f"""
SELECT k.query_id, k.rank, k.neighbor_id, k.distance, e.label AS neighbor_label
FROM ({KNN_EXACT_SQL}) k JOIN embeddings e ON e.vec_id = k.neighbor_id
WHERE k.distance <= 1.8
"""

# Latest state of each visit; within one processing time the greatest row wins.
LATEST_VISITS_SQL = f"""
SELECT DISTINCT ON (id_atencion) * FROM (
  SELECT id_atencion, id_cliente, documento_cliente,
         strptime(fecha_atencion, '%Y-%m-%d %H:%M:%S') AS fecha_atencion,
         strptime(fecha_proceso, '%Y-%m-%d %H:%M:%S') AS fecha_proceso,
         {_number('valor_facturado')} AS valor_facturado,
         estado, codigo_cups, canal_ingreso, json_detalle
  FROM ({CLEAN_VISITS_TEXT}))
ORDER BY id_atencion, fecha_proceso DESC, id_cliente DESC, documento_cliente DESC,
         fecha_atencion DESC, valor_facturado DESC NULLS LAST, estado DESC, codigo_cups DESC,
         canal_ingreso DESC, json_detalle DESC
"""

_PLAIN_ID = r"regexp_replace(regexp_replace({0}, '\.0\z', ''), '\A0+', '')"
_DIGITS = "regexp_replace({0}, '[^0-9]', '', 'g')"


def _matches(form: str, column: str) -> str:
    return (f"SELECT {form.format(column)} AS form, min(id_cliente) AS id, "
            f"count(DISTINCT id_cliente) AS n FROM ({LOADED_CUSTOMERS_SQL}) GROUP BY 1")


REPAIRED_IDS_SQL = f"""
SELECT v.id_atencion, v.id_cliente,
       CASE WHEN a.id IS NOT NULL THEN a.id
            WHEN b.id IS NOT NULL THEN CASE WHEN b.n = 1 THEN b.id END
            WHEN c.n = 1 THEN c.id END AS id_maestro,
       CASE WHEN a.id IS NOT NULL THEN 'id' WHEN b.id IS NOT NULL THEN 'id_normalizado'
            WHEN c.id IS NOT NULL THEN 'documento' END AS regla
FROM ({LOADED_VISITS_SQL}) v
LEFT JOIN ({_matches('{0}', 'id_cliente')}) a ON a.form = v.id_cliente
LEFT JOIN ({_matches(_PLAIN_ID, 'id_cliente')}) b
  ON b.form = {_PLAIN_ID.format('v.id_cliente')} AND b.form <> ''
LEFT JOIN ({_matches(_DIGITS, 'documento')}) c
  ON c.form = {_DIGITS.format('v.documento_cliente')} AND c.form <> ''
"""

_REAL_TIME = (r"(regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')"
              " AND TRY_CAST({0} AS TIMESTAMP) IS NOT NULL)")


def _losses(table: str, columns: list[str], typed: dict[str, str]) -> str:
    missing = " + ".join(f"CAST(NOT {_present(c)} AS INT)" for c in columns)
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS filas, "
        f"count(*) FILTER (NOT {_present(c)}) AS faltantes, "
        f"count(*) FILTER (NOT {_present(c)} AND {missing} = 1) AS unica_causa, "
        f"count(*) FILTER ({missing} = 0 AND NOT coalesce({typed.get(c, 'true')}, false)) "
        f"AS ilegibles FROM {table}" for c in columns)


INGESTION_LOSS_SQL = _losses("visits", _VISIT_COLS, {
    "fecha_atencion": _REAL_TIME.format("fecha_atencion"),
    "fecha_proceso": _REAL_TIME.format("fecha_proceso"),
    "valor_facturado": f"({_number('valor_facturado')}) IS NOT NULL",
}) + " UNION ALL " + _losses("customers", _CUSTOMER_COLS, {
    "fecha_registro": _REAL_TIME.format("fecha_registro"),
    "score_crediticio": f"({_number('score_crediticio')}) = floor({_number('score_crediticio')})",
})

ACTIVITY_PROFILE_SQL = f"""
SELECT c.id_cliente, c.segmento, c.ciudad, coalesce(v.n, 0) AS atenciones, v.total_facturado,
       v.ultima_atencion, coalesce(e.n, 0) AS eventos_app, e.ultimo_evento
FROM (SELECT DISTINCT ON (id_cliente) id_cliente, segmento, ciudad FROM ({LOADED_CUSTOMERS_SQL})
      ORDER BY id_cliente, fecha_registro DESC, segmento DESC, ciudad DESC) c
LEFT JOIN (SELECT id_cliente, count(*) AS n, max(fecha_atencion) AS ultima_atencion,
                  sum(valor_facturado) FILTER ({COMPLETED_VISIT}) AS total_facturado
           FROM ({LATEST_VISITS_SQL}) GROUP BY id_cliente) v ON v.id_cliente = c.id_cliente
LEFT JOIN (SELECT id_cliente, count(DISTINCT event_id) AS n, max(fecha_evento) AS ultimo_evento
           FROM ({LOADED_APP_EVENTS_SQL}) GROUP BY id_cliente) e ON e.id_cliente = c.id_cliente
"""

APP_SESSIONS_SQL = f"""
WITH single AS (
  SELECT DISTINCT id_cliente, event_id, event_name, fecha_evento FROM ({LOADED_APP_EVENTS_SQL})
  WHERE id_cliente <> '' AND fecha_evento IS NOT NULL),
paused AS (
  SELECT *, coalesce(fecha_evento - lag(fecha_evento) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM single WINDOW w AS (PARTITION BY id_cliente ORDER BY fecha_evento, event_id)),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (
    PARTITION BY id_cliente ORDER BY fecha_evento, event_id) AS session FROM paused),
ended AS (
  SELECT *, row_number() OVER (PARTITION BY id_cliente, session
                               ORDER BY fecha_evento DESC, event_name DESC NULLS LAST) AS back
  FROM numbered)
SELECT id_cliente, min(fecha_evento) AS inicio, max(fecha_evento) AS fin, count(*) AS eventos,
       max(event_name) FILTER (back = 1) AS ultimo_evento
FROM ended GROUP BY id_cliente, session
"""
