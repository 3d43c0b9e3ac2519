"""Shared SQL expressions and common table expressions (CTEs) used to build the queries' SQL definitions."""

from __future__ import annotations

SPACE = r"[\t-\r\x{85}\p{Z}]"

HEADLINE = "application_number, council_name, application_status, application_type, development_cost"
COUNCIL_KEYS = "council_name, application_status, application_type"
CATEGORY_KEYS = "council_name, development_type, application_status"
COST_MEASURES = """sum(development_cost) AS total_development_cost,
        avg(development_cost) AS average_development_cost, max(date_last_updated) AS latest_source_updated_at"""


def day(expr: str) -> str:
    """Return SQL that parses a `yyyy-MM-dd` string as a date, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"


def time(expr: str) -> str:
    """Return SQL that parses a `yyyy-MM-ddTHH:mm:ss[.ffffff]` string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    format_check = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS TIMESTAMP) END"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims surrounding whitespace and converts blank strings to null."""
    return f"nullif(regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g'), '')"


def key(expr: str) -> str:
    """Return SQL that normalizes a label into a key: trimmed, lowercased and with whitespace collapsed."""
    return f"lower(regexp_replace({trim_to_null(expr)}, '{SPACE}+', ' ', 'g'))"


def _flatten(table: str) -> str:
    return f"""
    SELECT *, planningportalapplicationnumber AS application_number, council.councilname AS council_name,
        applicationstatus AS application_status, applicationtype AS application_type,
        costofdevelopment AS development_cost, numberofnewdwellings AS number_of_new_dwellings,
        numberofstoreys AS number_of_storeys, developmentcategory AS development_category,
        {time("datelastupdated")} AS date_last_updated,
        {day("submissiondate")} AS submission_date,
        {day("lodgementdate")} AS lodgement_date,
        {day("determinationdate")} AS decision_date,
        list_transform(developmenttype, lambda element: element.developmenttype) AS development_types,
        list_transform(location, lambda site: site.lotplan) AS parcels
    FROM {table}"""


def council_mart(records: str) -> str:
    """Return SQL that aggregates a relation of flattened records into the council mart."""
    return f"SELECT {COUNCIL_KEYS}, count(*) AS application_count, {COST_MEASURES} FROM {records} GROUP BY ALL"


def category_mart(records: str) -> str:
    """Return SQL that aggregates a relation of flattened records into the category mart."""
    return f"""
    SELECT {CATEGORY_KEYS}, count(DISTINCT application_number) AS application_count, {COST_MEASURES}
    FROM (SELECT application_number, unnest(development_types) AS development_type FROM {records})
    JOIN {records} USING (application_number) GROUP BY ALL"""


def latest_deliveries(deliveries: str) -> str:
    """Return SQL that selects the delivery with the latest update time for each application number."""
    return f"""
    SELECT * FROM {deliveries} WHERE application_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY application_number ORDER BY date_last_updated DESC NULLS LAST, delivery_id DESC) = 1"""


def merged(deliveries: str) -> str:
    """Return SQL for the result of upserting a relation of deliveries into `records`."""
    return f"""
    WITH accepted AS (
        SELECT * FROM ({latest_deliveries(deliveries)}) d
        WHERE NOT EXISTS (
            SELECT 1 FROM records r WHERE r.application_number = d.application_number
            AND r.date_last_updated > coalesce(d.date_last_updated, TIMESTAMP '-infinity')))
    SELECT * FROM records ANTI JOIN accepted USING (application_number)
    UNION ALL BY NAME SELECT * FROM accepted"""


def status_changes(versions: str) -> str:
    """Return SQL that selects the versions in which an application's status is first set or changes."""
    return f"""
    SELECT * FROM (
        SELECT application_number, date_last_updated, application_status FROM {versions}
        WHERE application_number IS NOT NULL AND application_status IS NOT NULL AND date_last_updated IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY application_number, date_last_updated
            ORDER BY delivery_id DESC NULLS LAST, application_status DESC) = 1)
    QUALIFY application_status IS DISTINCT FROM
        lag(application_status) OVER (PARTITION BY application_number ORDER BY date_last_updated)"""


RECORDS = f"records AS ({_flatten('raw_applications')})"
DELIVERIES = f"deliveries AS ({_flatten('application_updates')})"
DISTINCT_DELIVERIES = (
    f"deliveries AS ({_flatten('(SELECT DISTINCT * FROM application_updates)')})"
)

MODELS = f"""{RECORDS},
categories AS (SELECT application_number, unnest(development_types) AS development_type FROM records),
council_mart AS ({council_mart("records")}),
category_mart AS ({category_mart("records")})"""

TIMELINES = f"""{RECORDS},
timelines AS (
    SELECT *, CASE WHEN decision_date >= lodgement_date THEN decision_date - lodgement_date END AS days,
        CASE WHEN lodgement_date IS NULL THEN 'missing lodgement date'
            WHEN decision_date IS NULL THEN 'missing decision date'
            WHEN decision_date < lodgement_date THEN 'negative timeline' END AS exclusion_reason
    FROM records)"""


def _json(expr: str, path: str, sql_type: str) -> str:
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    cast_expr = f"try_cast(json_extract_string({expr}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({expr}, '$.{path}') IN ({json_types[sql_type]}) THEN {cast_expr} END"


PAGES = f"""
verdicts AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS envelope,
        CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
            WHEN envelope IS NULL THEN 'not_json' WHEN json_type(envelope) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(envelope, '$.Application') = 'ARRAY' THEN 'ok' ELSE 'no_list' END AS verdict
    FROM feed_pages),
judged AS MATERIALIZED (
    SELECT run_id, page_number, fetched_at, verdict, json_extract(good, '$.Application[*]') AS elements,
        len(elements) AS record_count,
        {_json("good", "TotalPages", "BIGINT")} AS total_pages,
        {_json("good", "TotalCount", "BIGINT")} AS total_count
    FROM (SELECT *, CASE WHEN verdict = 'ok' THEN envelope END AS good FROM verdicts)),
json_records AS (
    SELECT run_id, page_number, fetched_at, generate_subscripts(elements, 1) AS position, unnest(elements) AS record
    FROM judged),
page_records AS (
    SELECT run_id, page_number, fetched_at, position,
        {_json("record", "PlanningPortalApplicationNumber", "VARCHAR")} AS application_number,
        {_json("record", "Council.CouncilName", "VARCHAR")} AS council_name,
        {_json("record", "ApplicationStatus", "VARCHAR")} AS application_status,
        {_json("record", "ApplicationType", "VARCHAR")} AS application_type,
        {_json("record", "CostOfDevelopment", "DOUBLE")} AS development_cost,
        {_json("record", "NumberOfNewDwellings", "DOUBLE")} AS number_of_new_dwellings,
        {_json("record", "NumberOfStoreys", "DOUBLE")} AS number_of_storeys,
        {_json("record", "DateLastUpdated", "VARCHAR")} AS update_text,
        {time("update_text")} AS date_last_updated,
        CASE WHEN json_type(record, '$.DevelopmentType') = 'ARRAY' THEN list_transform(
            json_extract(record, '$.DevelopmentType[*]'),
            lambda element: {_json("element", "DevelopmentType", "VARCHAR")}) END AS development_types
    FROM json_records)"""

RUNS = f"""{PAGES},
requests AS (
    SELECT run_id, unnest(generate_series(1, greatest(1, CASE WHEN page_count IS NULL
        THEN (SELECT max(page_number) FROM feed_pages p WHERE p.run_id = r.run_id)
        ELSE least(page_count, 50) END))) AS page_number
    FROM ingest_runs r),
reached AS (
    SELECT run_id, page_number, verdict IS DISTINCT FROM 'ok' AS fails, record_count
    FROM requests LEFT JOIN judged USING (run_id, page_number)
    QUALIFY NOT coalesce(bool_or(fails OR page_number >= total_pages) OVER (
        PARTITION BY run_id ORDER BY page_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)),
outcomes AS (
    SELECT run_id, started_at, count(*) FILTER (NOT fails) AS pages_read,
        coalesce(sum(record_count), 0)::BIGINT AS record_count, min(page_number) FILTER (fails) AS failed_page,
        CASE WHEN bool_or(fails) THEN 'failed' WHEN sum(record_count) = 0 THEN 'empty' ELSE 'loaded' END AS outcome
    FROM reached JOIN ingest_runs USING (run_id) GROUP BY run_id, started_at),
loaded_records AS (
    SELECT page_records.*, dense_rank() OVER (ORDER BY started_at DESC, run_id DESC) AS recency
    FROM page_records JOIN outcomes USING (run_id)
    WHERE outcome = 'loaded' AND page_number BETWEEN 1 AND pages_read)"""

PUBLISHED_RECORDS = f"""{RUNS},
passing AS (
    SELECT recency FROM loaded_records GROUP BY recency
    HAVING count(*) = least(count(DISTINCT application_number), count(council_name), count(application_status),
            count(application_type), count(date_last_updated))
        AND count(*) FILTER (list_unique(development_types) < len(development_types)) = 0),
published AS (SELECT * FROM loaded_records WHERE recency = (SELECT min(recency) FROM passing))"""
