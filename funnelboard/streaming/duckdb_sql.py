"""DuckDB reference queries for each streaming job's output after it has processed the entire feed."""

from funnelboard.operators.duckdb_sql import (
    IN_SCOPE,
    MEASURES,
    NEWEST_FIRST,
    SEGMENT,
    closing_time,
    day_type,
    milestone_events_sql,
    scorecard_ctes,
)
from funnelboard.plans.duckdb_sql import TARGET_ROLLUP

_SALE_UPDATES = f"(SELECT *, {SEGMENT} AS segment FROM order_updates WHERE {IN_SCOPE} AND order_id IS NOT NULL)"
_IS_FIRST_ARRIVAL = (
    "row_number() OVER (PARTITION BY order_id ORDER BY received_ts, update_id) = 1"
)
_MILESTONE_REPORTS = f"""(
    SELECT *, {closing_time("milestone_ts")} AS closes_at FROM {milestone_events_sql(_SALE_UPDATES)}
    QUALIFY row_number() OVER (PARTITION BY order_id, milestone ORDER BY received_ts, update_id) = 1)"""

STREAMING_SCORECARD = (
    scorecard_ctes(
        days="(SELECT received_ts::DATE AS business_date FROM order_updates)",
        counted=f"""
            SELECT *, sto_co AS sto, {SEGMENT} AS segment
            FROM (FROM reports JOIN order_updates ON received_ts <= {closing_time("business_date")} AND order_id IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY business_date, order_id ORDER BY {NEWEST_FIRST}) = 1)
            WHERE {IN_SCOPE} AND business_date IN (io_ts::DATE, re_ts::DATE, ps_ts::DATE)""",
    )
    + f"SELECT business_date, branch, wok, {MEASURES} FROM cards WHERE level = 'wok'"
)

STREAMING_HOURLY_FUNNEL = f"""
    SELECT date_trunc('hour', milestone_ts) AS hour_start, branch, milestone, count(*) AS total,
           count(*) FILTER (segment = 'ih') AS ih, count(*) FILTER (segment = 'ezw') AS ezw
    FROM {_MILESTONE_REPORTS} WHERE received_ts <= closes_at GROUP BY ALL"""

STREAMING_LATE_MILESTONES = f"""
    SELECT order_id, milestone, wok, milestone_ts, received_ts,
           (epoch_us(received_ts) - epoch_us(closes_at)) // 1000000 AS seconds_late
    FROM {_MILESTONE_REPORTS} WHERE received_ts > closes_at"""

STREAMING_DAILY_EXTRACT = f"""
    SELECT io_ts::DATE AS io_date, service_id, order_id, branch, wok, sto_co, product_commercial_name, process_state,
           io_ts, re_ts, ps_ts, last_update
    FROM (FROM order_updates WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}) = 1)
    WHERE {IN_SCOPE} AND io_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY io_date, service_id ORDER BY last_update DESC, order_id DESC) = 1"""

STREAMING_TARGET_REACHED = f"""
    SELECT milestone_ts::DATE AS business_date, r.wok, milestone,
           CASE milestone WHEN 'io' THEN target_io WHEN 're' THEN target_re ELSE target_ps END AS target,
           received_ts AS reached_ts
    FROM {_MILESTONE_REPORTS} r JOIN ({TARGET_ROLLUP}) t ON regional = 'EAST' AND r.wok = t.wok
        AND periode = strftime(milestone_ts, '%Y%m') AND flag_days = {day_type("milestone_ts")}
    WHERE received_ts <= closes_at AND segment = 'ih'
    QUALIFY row_number() OVER (PARTITION BY business_date, r.wok, milestone ORDER BY received_ts) = target"""

STREAMING_STALLED_ORDERS = f"""
    FROM (SELECT order_id, wok, received_ts AS opened_ts, received_ts + INTERVAL 48 HOUR AS due_ts
          FROM {_SALE_UPDATES} WHERE io_ts IS NOT NULL QUALIFY {_IS_FIRST_ARRIVAL}) opened
    WHERE due_ts < (SELECT max(received_ts) FROM order_updates)
      AND NOT EXISTS (FROM order_updates u WHERE u.order_id = opened.order_id AND received_ts <= due_ts
                      AND (ps_ts IS NOT NULL OR process_state = 'CANCELLED'))"""

STREAMING_REPEAT_SALES = f"""
    SELECT order_id, service_id, received_ts AS seen_ts,
           lag(order_id) OVER in_turn AS previous_order_id, lag(received_ts) OVER in_turn AS previous_seen_ts
    FROM (FROM {_SALE_UPDATES} WHERE io_ts IS NOT NULL AND service_id <> '' QUALIFY {_IS_FIRST_ARRIVAL})
    WINDOW in_turn AS (PARTITION BY service_id ORDER BY received_ts, update_id)
    QUALIFY seen_ts <= previous_seen_ts + INTERVAL 24 HOUR"""
