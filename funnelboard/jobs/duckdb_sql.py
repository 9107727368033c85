"""DuckDB SQL equivalents of the batch jobs' results with default arguments."""

from funnelboard.operators.duckdb_sql import (
    DAY,
    IN_SCOPE,
    MEASURES,
    NEWEST_FIRST,
    SEGMENT,
    TRACKED_COLUMNS,
    dates,
    funnel_count_exprs,
    scorecard_ctes,
)
from funnelboard.plans.duckdb_sql import DATED_EXTRACTS, PUBLICATION_STATUS


def _build_extract_count_sql(day: str) -> str:
    services_sql = f"SELECT DISTINCT service_id FROM order_detail WHERE {IN_SCOPE} AND io_ts::DATE = {day}"
    return f"(SELECT count(*) FROM ({services_sql}))"


def _build_daily_counts_sql(orders_relation: str) -> str:
    return f"""
    SELECT business_date, branch, wok, sto_co AS sto, {funnel_count_exprs("{ts}::DATE = business_date")}
    FROM (SELECT *, {SEGMENT} AS segment,
                 unnest(list_distinct([io_ts::DATE, re_ts::DATE, ps_ts::DATE])) AS business_date
          FROM {orders_relation} WHERE {IN_SCOPE})
    GROUP BY ALL"""


SCHEDULED_REPORT_RUN = f"""{scorecard_ctes()},
    sizes AS (
        SELECT count(*) AS card_rows, count(*) FILTER (level = 'wok') AS woks,
               sum(io) FILTER (level = 'wok') AS wok_io, sum(ps) FILTER (level = 'wok') AS wok_ps,
               sum(io) FILTER (level = 'branch') AS branch_io, sum(ps) FILTER (level = 'branch') AS branch_ps
        FROM cards)
    SELECT output, if(card_rows > 0, 'published', 'no_data') AS status, {DAY} AS business_date,
           TIMESTAMP '2024-05-31 21:15:00' AS as_of, if(card_rows > 0, size, NULL) AS row_count,
           io::BIGINT AS io, ps::BIGINT AS ps
    FROM sizes, LATERAL (VALUES ('daily_order_extract', {_build_extract_count_sql(DAY)}, NULL, NULL),
                                ('wok_scorecard', woks, wok_io, wok_ps),
                                ('branch_scorecard', card_rows - woks, branch_io, branch_ps),
                                ('performance_matrix', card_rows + 3, branch_io, branch_ps),
                                ('performance_digest', 1, branch_io, branch_ps)) outputs(output, size, io, ps)"""

NO_DATA_GUARD = f"""
    SELECT 'normal' AS scenario, *, {_build_extract_count_sql("DATE '2024-06-01'")} AS extract_rows FROM ({PUBLICATION_STATUS})
    UNION ALL SELECT 'quiet_day', *, {_build_extract_count_sql("DATE '2023-01-02'")} FROM ({PUBLICATION_STATUS})
    UNION ALL SELECT 'unknown_region', 'no_data', 0, 0, {_build_extract_count_sql(DAY)}"""

CLOSING_REPORT_RUN = f"""{scorecard_ctes(dates("2024-05-31", "2024-06-01"))}
    SELECT business_date, level, territory,
           if(business_date = {DAY}, TIMESTAMP '2024-06-01 08:15:00', TIMESTAMP '2024-06-01 10:15:00') AS run_ts,
           business_date = {DAY} AS is_closing, {MEASURES}
    FROM cards"""

SCORECARD_BACKFILL = f"""{scorecard_ctes(dates())}
    SELECT business_date, branch, wok, {MEASURES} FROM cards WHERE level = 'wok'"""

DAILY_FUNNEL_COUNTS = _build_daily_counts_sql("order_detail")

EXTRACT_BACKFILL = f"""
    SELECT io_date, service_id, order_id, sto_co, process_state, io_ts, last_update FROM {DATED_EXTRACTS}"""

ORDER_UPDATES_MERGE = f"""
    SELECT {TRACKED_COLUMNS}
    FROM (SELECT update_id, {TRACKED_COLUMNS} FROM order_updates UNION ALL SELECT NULL, {TRACKED_COLUMNS} FROM order_detail)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY {NEWEST_FIRST}, {TRACKED_COLUMNS.replace(",", " DESC,")} DESC) = 1"""

ORDER_MERGE_LOG = f"""
    WITH versions AS (
        SELECT dense_rank() OVER (ORDER BY received_ts::DATE) AS batch_no, order_id, last_update, update_id
        FROM order_updates
        UNION ALL SELECT 0, order_id, last_update, NULL FROM order_detail),
    placed AS (
        SELECT batch_no, order_id, dense_rank() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}) AS place
        FROM versions WHERE order_id IS NOT NULL),
    contests AS (
        SELECT batch_no, min(place) AS offered,
               min(min(place)) OVER (PARTITION BY order_id ORDER BY batch_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
        FROM placed GROUP BY batch_no, order_id),
    counted AS (
        SELECT batch_no, count(offered) FILTER (held IS NULL) AS inserted, count(*) FILTER (offered < held) AS replaced
        FROM (SELECT batch_no FROM versions UNION SELECT 0) LEFT JOIN contests USING (batch_no) GROUP BY batch_no)
    SELECT *, (sum(inserted) OVER (ORDER BY batch_no))::BIGINT AS orders FROM counted"""

INCREMENTAL_FUNNEL_REFRESH = _build_daily_counts_sql(f"({ORDER_UPDATES_MERGE})")

_PII_COLUMNS = """customer_account_id name no_handphone address longitude latitude list_msisdn_orbit c_engineermemo
                       c_urlevidence""".split()

CUSTOMER_DATA_RETENTION = f"""
    WITH judged AS (
        SELECT *, coalesce(last_update < TIMESTAMP '2024-05-05' AND (
                      order_type = 'TERMINATE' AND process_state = 'COMPLETED'
                      OR order_type = 'NEW SALES' AND process_state = 'CANCELLED'), false) AS has_ended
        FROM order_detail),
    marked AS (
        SELECT *, if(service_id <> '', first(has_ended) OVER latest_first, has_ended) AS erased
        FROM judged
        WINDOW latest_first AS (
            PARTITION BY service_id ORDER BY last_update DESC, order_id DESC, order_type DESC, process_state DESC))
    SELECT order_id, service_id, last_update, erased,
           {", ".join(f"if(erased, NULL, {name}) AS {name}" for name in _PII_COLUMNS)}
    FROM marked"""
