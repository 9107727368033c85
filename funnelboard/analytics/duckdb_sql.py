"""DuckDB reference SQL for the expected results of the exact analytics queries with default arguments."""

from funnelboard.operators.duckdb_sql import (
    COUNT_NAMES,
    IN_SCOPE,
    NEWEST_FIRST,
    SALES,
    SEGMENT,
    closing_time,
    dates,
    day_type,
    render_per_milestone,
    milestone_events_sql,
    leading_number,
    funnel_count_exprs,
    percent,
    scorecard_ctes,
    sum_exprs,
    normalize_text,
)
from funnelboard.plans.duckdb_sql import DATED_RUNS

MONTH_TO_DATE_ATTAINMENT = f"""{scorecard_ctes(dates("2024-04-01", "2024-06-30"))}
    SELECT *, {percent("mtd_actual", "mtd_target")} AS mtd_attainment,
           greatest(month_target - mtd_actual, 0) / nullif(last_day(business_date) - business_date, 0) AS needed_per_day
    FROM (SELECT business_date, wok, metric,
                 sum(actual) OVER (month ORDER BY business_date)::BIGINT AS mtd_actual,
                 sum(target) OVER (month ORDER BY business_date)::BIGINT AS mtd_target,
                 sum(target) OVER month::BIGINT AS month_target
          FROM (SELECT *, 'io' AS metric, io_ih AS actual, target_io AS target FROM cards
                UNION ALL SELECT *, 'ps', ps_ih, target_ps FROM cards)
          WHERE level = 'wok' WINDOW month AS (PARTITION BY wok, metric, month(business_date)))
    WHERE business_date <= DATE '2024-06-03'"""

ATTAINMENT_STREAKS = f"""{scorecard_ctes(dates())},
    banded AS (
        SELECT *, CASE WHEN target_ps = 0 THEN 'no_target' WHEN drr_ps < 50 THEN 'red'
                       WHEN drr_ps < 100 THEN 'amber' ELSE 'green' END AS band
        FROM cards WHERE level = 'wok'),
    breaks AS (
        SELECT *, band IS DISTINCT FROM lag(band) OVER (PARTITION BY wok ORDER BY business_date) AS starts FROM banded)
    SELECT wok, min(business_date) AS first_date, max(business_date) AS last_date, band,
           count(*)::INT AS streak_days, {sum_exprs(["ps_ih", "target_ps"])}
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY wok ORDER BY business_date) AS streak FROM breaks)
    GROUP BY wok, band, streak"""

LEADERBOARD_MOVEMENT = f"""{scorecard_ctes(dates())}
    SELECT business_date, level, metric, territory, position,
           lag(position) OVER (PARTITION BY level, metric, territory ORDER BY business_date)
               - position AS places_gained,
           count(*) FILTER (position <= 3) OVER (
               PARTITION BY level, metric, territory, month(business_date) ORDER BY business_date)::INT AS podium_days
    FROM boards"""

STO_SHORTFALL_DRIVERS = f"""
    SELECT wok, row_number() OVER (PARTITION BY wok ORDER BY month_target - ps_ih DESC, sto)::INT AS position,
           sto, ps_ih, month_target, month_target - ps_ih AS shortfall
    FROM (SELECT DISTINCT wok, sto,
                 (SELECT count(*) FROM {SALES} s
                  WHERE s.sto = p.sto AND segment = 'ih' AND strftime(ps_ts, '%Y%m') = '202405') AS ps_ih,
                 (SELECT coalesce(sum({leading_number("target_ps")}
                                      * CASE flag_days WHEN 'weekdays' THEN 23 WHEN 'weekend' THEN 8 END), 0)
                  FROM targets t WHERE t.territory = p.sto AND periode = '202405') AS month_target
          FROM territory p WHERE regional = 'EAST' AND sto IS NOT NULL)
    WHERE month_target > ps_ih QUALIFY position <= 3"""

ROLLING_FUNNEL_TREND = f"""
    SELECT sto, business_date,
           count(*) FILTER (io_age = 0) AS io, count(*) FILTER (ps_age = 0) AS ps,
           count(*) FILTER (io_age BETWEEN 0 AND 6) AS io_7d, count(*) FILTER (ps_age BETWEEN 0 AND 6) AS ps_7d,
           io_7d / nullif(count(*) FILTER (io_age BETWEEN 7 AND 13), 0) - 1 AS io_change,
           ps_7d / nullif(count(*) FILTER (ps_age BETWEEN 7 AND 13), 0) - 1 AS ps_change
    FROM (SELECT sto, business_date, business_date - io_ts::DATE AS io_age, business_date - ps_ts::DATE AS ps_age
          FROM {SALES}, {dates()})
    GROUP BY 1, 2"""

INTRADAY_PACE_PROFILE = f"""
    SELECT branch, {day_type("milestone_ts")} AS flag_days, milestone, h::INT AS hour_of_day,
           count(*) FILTER (hour(milestone_ts) = h) AS event_count,
           count(*) FILTER (hour(milestone_ts) <= h) / count(*) AS cumulative_share
    FROM {milestone_events_sql()}, range(24) hours(h) GROUP BY ALL"""

DAILY_VOLUME_ANOMALIES = f"""
    WITH daily AS (
        SELECT wok, business_date, count(*) FILTER (io_ts::DATE = business_date) AS io
        FROM {SALES}, {dates()} GROUP BY ALL)
    SELECT d.wok, d.business_date, d.io, median(p.io::DOUBLE) AS usual, mad(p.io::DOUBLE) AS spread,
           (d.io - usual) / greatest(spread, 1) AS score,
           CASE WHEN score > 4 THEN 'high' WHEN score < -4 THEN 'low' ELSE 'normal' END AS verdict
    FROM daily d JOIN daily p ON p.wok IS NOT DISTINCT FROM d.wok AND d.business_date - p.business_date BETWEEN 1 AND 28
        AND {day_type("p.business_date")} = {day_type("d.business_date")}
    WHERE d.business_date >= DATE '2024-04-29' GROUP BY 1, 2, 3"""

NATIONAL_HIERARCHY_ROLLUP = f"""
    WITH leaves AS (
        SELECT periode, if(region = 'EST', 'EAST', region) AS region, branch, wok, sto_co AS sto,
               {funnel_count_exprs("strftime({ts}, '%Y%m') = periode")}
        FROM (SELECT *, {SEGMENT} AS segment,
                     unnest(list_distinct([{render_per_milestone("strftime({m}_ts, '%Y%m')")}])) AS periode
              FROM order_detail WHERE order_type = 'NEW SALES')
        GROUP BY 1, 2, 3, 4, 5)
    SELECT periode, ['national', 'region', 'branch', 'wok', 'sto'][depth + 1] AS level,
           if(depth >= 1, region, NULL) AS region, if(depth >= 2, branch, NULL) AS branch,
           if(depth >= 3, wok, NULL) AS wok, if(depth >= 4, sto, NULL) AS sto, {sum_exprs(COUNT_NAMES)}
    FROM leaves, range(5) depths(depth) GROUP BY 1, 2, 3, 4, 5, 6"""

CHANNEL_FUNNEL_CUBE = f"""
    SELECT *, {percent("ps", "io")} AS ps_per_io
    FROM (SELECT strftime(milestone_ts, '%Y%m') AS periode, branch, channel_name, segment,
                 grouping(branch) = 1 AS all_branches, grouping(channel_name) = 1 AS all_channels,
                 grouping(segment) = 1 AS all_segments, {render_per_milestone("count(*) FILTER (milestone = '{m}') AS {m}")}
          FROM {milestone_events_sql()} GROUP BY periode, CUBE (branch, channel_name, segment))"""

PRODUCT_SEGMENT_MIX = f"""
    SELECT periode, product_commercial_name, segment, count(*) AS ps,
           count(*) / sum(count(*)) OVER (PARTITION BY periode) AS share,
           count(price) AS priced_rows, coalesce(sum(price), 0)::BIGINT AS price_total
    FROM (SELECT *, strftime(ps_ts, '%Y%m') AS periode,
                 CASE WHEN regexp_full_match(price_package, '[0-9]{{1,9}}') THEN price_package::BIGINT END AS price
          FROM {SALES} WHERE ps_ts IS NOT NULL)
    GROUP BY 1, 2, 3"""

SALES_AGENT_LEADERBOARD = f"""
    SELECT *, coalesce(['gold', 'silver', 'bronze'][position], 'plain') AS tier
    FROM (SELECT periode, branch,
                 row_number() OVER (PARTITION BY periode, branch ORDER BY services DESC, sf_code)::INT AS position,
                 sf_code, sf_name, services, active_days
          FROM (SELECT strftime(ps_ts, '%Y%m') AS periode, branch, sf_code, min(sf_name) AS sf_name,
                       count(DISTINCT service_id) AS services, count(DISTINCT ps_ts::DATE) AS active_days
                FROM {SALES} WHERE ps_ts IS NOT NULL AND sf_code <> '' AND service_id <> '' GROUP BY ALL))
    WHERE position <= 10"""

COHORT_CONVERSION = f"""
    SELECT io_ts::DATE AS io_date, wok, count(*) AS io,
           count(*) FILTER (re_ts >= io_ts) AS reached_re, count(*) FILTER (ps_ts >= io_ts) AS reached_ps,
           count(*) FILTER (ps_ts BETWEEN io_ts AND io_ts + INTERVAL 24 HOUR) AS ps_24h,
           count(*) FILTER (ps_ts BETWEEN io_ts AND io_ts + INTERVAL 72 HOUR) AS ps_72h,
           count(*) FILTER (ps_ts BETWEEN io_ts AND io_ts + INTERVAL 168 HOUR) AS ps_168h,
           reached_ps / io AS ps_rate
    FROM {SALES} WHERE io_ts IS NOT NULL GROUP BY 1, 2"""

MILESTONE_LEAD_TIMES = f"""
    WITH lengths AS (
        UNPIVOT (SELECT wok, segment, re - io AS io_re, ps - re AS re_ps, ps - io AS io_ps
                 FROM (SELECT *, {render_per_milestone("floor(epoch({m}_ts))::BIGINT AS {m}")} FROM {SALES}))
        ON io_re, re_ps, io_ps INTO NAME leg VALUE seconds),
    sorted AS (
        SELECT wok, segment, leg, count(*) FILTER (seconds >= 0) AS n, count(*) FILTER (seconds < 0) AS negative_rows,
               list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS measured
        FROM lengths GROUP BY ALL)
    SELECT wok, segment, leg, n AS measured_rows, negative_rows, list_avg(measured) AS mean_seconds,
           measured[(n * 50 + 99) // 100] AS p50_seconds, measured[(n * 90 + 99) // 100] AS p90_seconds,
           measured[(n * 99 + 99) // 100] AS p99_seconds
    FROM sorted"""

DAILY_OPEN_BACKLOG = f"""
    SELECT business_date, wok, count(age) AS open_orders,
           count(*) FILTER (age <= 1) AS age_0_1, count(*) FILTER (age BETWEEN 2 AND 3) AS age_2_3,
           count(*) FILTER (age BETWEEN 4 AND 7) AS age_4_7, count(*) FILTER (age >= 8) AS age_8_plus
    FROM (SELECT business_date, wok,
                 coalesce(ps_ts, if(process_state = 'CANCELLED', coalesce(last_update, io_ts), NULL))::DATE AS closed,
                 CASE WHEN io_ts::DATE <= business_date AND (closed IS NULL OR closed > business_date)
                      THEN business_date - io_ts::DATE END AS age
          FROM {SALES}, {dates()} WHERE io_ts IS NOT NULL)
    GROUP BY ALL"""

FUNNEL_LOSS_REASONS = f"""
    SELECT *, row_number() OVER ranking::INT AS position,
           sum(losses) OVER ranking / sum(losses) OVER (PARTITION BY branch, kind) AS cumulative_share
    FROM (SELECT branch, kind, coalesce(nullif({normalize_text("written")}, ''), 'UNKNOWN') AS category,
                 count(*) AS losses, count(ps_ts) AS recovered
          FROM (SELECT *, 'cancel' AS kind, cancel_category AS written FROM {SALES} WHERE process_state = 'CANCELLED'
                UNION ALL SELECT *, 'fallout', fallout_category FROM {SALES} WHERE fallout_ts IS NOT NULL)
          GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY branch, kind ORDER BY losses DESC, category)"""

APPOINTMENT_ADHERENCE = f"""
    SELECT wok, date_trunc('week', appointment_start)::DATE AS week_start, count(*) AS booked,
           count(*) - count(c_actstart) AS no_start, count(c_actstart) - count(began) AS unreadable,
           count(*) FILTER (began < appointment_start) AS early,
           count(*) FILTER (began BETWEEN appointment_start AND appointment_end) AS on_time,
           count(*) FILTER (began > appointment_end) AS late,
           avg(epoch(began - appointment_end)) FILTER (began > appointment_end) / 60 AS mean_late_minutes
    FROM (SELECT *, try_strptime(c_actstart, '%Y-%m-%d %H:%M:%S') AS parsed,
                 if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = c_actstart AND year(parsed) > 0, parsed, NULL) AS began
          FROM {SALES} WHERE appointment_end > appointment_start)
    GROUP BY ALL"""

CREW_DOUBLE_BOOKINGS = """
    WITH bookings AS (
        SELECT DISTINCT c_amcrew, order_id, appointment_start, appointment_end FROM order_detail
        WHERE process_state IS DISTINCT FROM 'CANCELLED' AND c_amcrew <> '' AND appointment_end > appointment_start)
    SELECT a.*, count(*) AS clashes, min(b.order_id) AS first_other_order
    FROM bookings a JOIN bookings b ON a.c_amcrew = b.c_amcrew AND a.order_id <> b.order_id
        AND a.appointment_start < b.appointment_end AND b.appointment_start < a.appointment_end
    GROUP BY ALL"""

DEVICE_SERIAL_REUSE = f"""
    SELECT device, {normalize_text("item")} AS serial, count(DISTINCT service_id) AS services, count(DISTINCT sto_co) AS stos,
           min(ps_ts) AS first_ps_ts, max(ps_ts) AS last_ps_ts
    FROM (SELECT *, unnest(string_split(items, ',')) AS item
          FROM (UNPIVOT (SELECT service_id, sto_co, ps_ts,
                                list_sn_ont AS ont, list_sn_stb AS stb, list_sn_orbit AS orbit
                         FROM order_detail WHERE service_id <> '')
                ON ont, stb, orbit INTO NAME device VALUE items))
    WHERE serial NOT IN ('', 'UNKNOWN') GROUP BY 1, 2 HAVING services > 1"""

EARLY_CHURN = f"""
    SELECT strftime(ps_ts, '%Y%m') AS periode, channel_name, count(*) AS activated, count(ended) AS churned,
           churned / activated AS churn_rate, avg(epoch(ended - ps_ts)) / 86400 AS mean_days
    FROM (SELECT *, (SELECT min(t.ps_ts) FROM order_detail t
                     WHERE t.service_id = a.service_id AND t.order_type = 'TERMINATE'
                       AND t.ps_ts > a.ps_ts AND t.ps_ts <= a.ps_ts + INTERVAL 720 HOUR) AS ended
          FROM (SELECT service_id, ps_ts, channel_name FROM {SALES} WHERE service_id <> '' AND ps_ts IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY ps_ts, channel_name NULLS LAST) = 1) a)
    GROUP BY 1, 2"""

REORDER_CHAINS = """
    WITH RECURSIVE links AS (
        SELECT order_id, nullif(min(order_id_prev), order_id) AS parent
        FROM order_detail WHERE order_id IS NOT NULL GROUP BY order_id),
    attempts AS (
        SELECT order_id, order_id AS root_order_id, 1 AS attempt_no FROM links l
        WHERE NOT EXISTS (FROM links p WHERE p.order_id = l.parent)
        UNION ALL SELECT l.order_id, root_order_id, attempt_no + 1
        FROM attempts a JOIN links l ON l.parent = a.order_id)
    SELECT order_id, root_order_id, attempt_no,
           nullif(count(root_order_id) OVER (PARTITION BY root_order_id), 0) AS chain_orders,
           root_order_id IS NULL AS looped
    FROM links LEFT JOIN attempts USING (order_id)"""

CUSTOMER_CLUSTERS = """
    WITH RECURSIVE identifiers AS (
        UNPIVOT (SELECT order_id, nullif(service_id, '') AS service, nullif(customer_account_id, '') AS account,
                        if(length(digits) >= 8 AND digits <> repeat(digits[1], length(digits)), digits, NULL) AS phone
                 FROM (SELECT *, regexp_replace(no_handphone, '[^0-9]', '', 'g') AS digits FROM order_detail))
        ON service, account, phone INTO NAME kind VALUE value),
    links AS (
        SELECT DISTINCT a.order_id AS here, b.order_id AS there
        FROM identifiers a JOIN identifiers b USING (kind, value)),
    reached AS (
        SELECT order_id, order_id AS origin FROM order_detail WHERE order_id IS NOT NULL
        UNION SELECT there, origin FROM reached JOIN links ON here = order_id AND there > origin)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_orders
    FROM (SELECT order_id, min(origin) AS cluster_id FROM reached GROUP BY order_id)"""

DEMAND_HOTSPOTS = rf"""
    WITH RECURSIVE cells AS (
        SELECT floor(x * 100)::INT AS cell_x, floor(y * 100)::INT AS cell_y, count(*) AS order_rows
        FROM (SELECT TRY_CAST(longitude AS DECIMAL(34, 28)) AS x, TRY_CAST(latitude AS DECIMAL(34, 28)) AS y
              FROM {SALES}
              WHERE regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
                AND regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?'))
        WHERE abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0) GROUP BY ALL HAVING count(*) >= 3),
    touching AS (
        SELECT a.cell_x, a.cell_y, b.cell_x AS next_x, b.cell_y AS next_y
        FROM cells a, range(-1, 2) across(dx), range(-1, 2) up(dy), cells b
        WHERE b.cell_x = a.cell_x + dx AND b.cell_y = a.cell_y + dy),
    reached AS (
        SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM cells
        UNION SELECT next_x, next_y, origin FROM reached JOIN touching USING (cell_x, cell_y)
        WHERE [next_x, next_y] > origin)
    SELECT cell_x, cell_y, order_rows, origin[1] AS hotspot_x, origin[2] AS hotspot_y,
           count(*) OVER (PARTITION BY origin) AS hotspot_cells,
           sum(order_rows) OVER (PARTITION BY origin)::BIGINT AS hotspot_rows
    FROM cells JOIN (SELECT cell_x, cell_y, min(origin) AS origin FROM reached GROUP BY ALL) USING (cell_x, cell_y)"""

ORDER_STATE_HISTORY = """
    WITH versions AS (
        FROM order_updates WHERE order_id IS NOT NULL AND last_update IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id, last_update ORDER BY update_id DESC) = 1),
    breaks AS (
        SELECT *, row_number() OVER history = 1
                  OR process_state IS DISTINCT FROM lag(process_state) OVER history AS starts
        FROM versions WINDOW history AS (PARTITION BY order_id ORDER BY last_update))
    SELECT order_id, spell_no, process_state, min(last_update) AS valid_from,
           lead(min(last_update)) OVER (PARTITION BY order_id ORDER BY spell_no) AS valid_to, count(*) AS versions
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY order_id ORDER BY last_update)::INT AS spell_no FROM breaks)
    GROUP BY 1, 2, 3"""

AS_SEEN_RUN_COUNTS = f"""
    SELECT run_id, branch, business_date, {render_per_milestone("count(*) FILTER ({m}_ts::DATE = business_date) AS {m}")}
    FROM (FROM {DATED_RUNS} JOIN order_updates ON received_ts <= as_of
          WHERE run_kind = 'scheduled' AND order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY run_id, order_id ORDER BY {NEWEST_FIRST}) = 1)
    WHERE {IN_SCOPE} GROUP BY 1, 2, 3 HAVING io + re + ps > 0"""

# For every date on which an order ever had a milestone, its latest version in the evening, closing and final snapshots.
_ORDER_SNAPSHOTS = f"""(
    FROM (FROM (SELECT DISTINCT order_id, milestone_ts::DATE AS day FROM {milestone_events_sql("order_updates")})
          JOIN order_updates USING (order_id), (VALUES ('evening'), ('closing'), ('final')) views(view)
          WHERE CASE view WHEN 'evening' THEN received_ts <= day + TIME '21:15:00'
                          WHEN 'closing' THEN received_ts <= {closing_time("day")} ELSE true END
          QUALIFY row_number() OVER (PARTITION BY day, view, order_id ORDER BY {NEWEST_FIRST}) = 1)
    WHERE {IN_SCOPE})"""

CLOSING_RESTATEMENT = f"""
    SELECT day AS business_date, wok, milestone, count(*) FILTER (view = 'evening') AS evening_count,
           count(*) FILTER (view = 'closing') AS closing_count, count(*) FILTER (view = 'final') AS final_count,
           closing_count - evening_count AS restated, final_count - closing_count AS missed
    FROM {milestone_events_sql(_ORDER_SNAPSHOTS)} WHERE milestone_ts::DATE = day GROUP BY 1, 2, 3"""

CLOSING_EXTRACT_CHANGES = f"""
    WITH extracts AS (
        FROM {_ORDER_SNAPSHOTS} WHERE io_ts::DATE = day
        QUALIFY row_number() OVER (PARTITION BY day, view, service_id ORDER BY last_update DESC, order_id DESC) = 1)
    SELECT coalesce(o.day, n.day) AS io_date, coalesce(o.service_id, n.service_id) AS service_id,
           CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
           o.order_id AS old_order_id, n.order_id AS new_order_id,
           o.process_state AS old_state, n.process_state AS new_state
    FROM (FROM extracts WHERE view = 'evening') o
    FULL JOIN (FROM extracts WHERE view = 'closing') n
        ON o.day = n.day AND o.service_id IS NOT DISTINCT FROM n.service_id
    WHERE o.order_id IS DISTINCT FROM n.order_id OR o.process_state IS DISTINCT FROM n.process_state"""

# Exact results used to validate the approximate queries.
EXACT_DISTINCT_SERVICES = f"""
    SELECT branch, business_date,
           count(DISTINCT service_id) FILTER (business_date = io_ts::DATE) AS services_1d,
           count(DISTINCT service_id) FILTER (business_date - io_ts::DATE BETWEEN 0 AND 6) AS services_7d,
           count(DISTINCT service_id) FILTER (business_date - io_ts::DATE BETWEEN 0 AND 27) AS services_28d
    FROM {SALES}, {dates()} WHERE io_ts IS NOT NULL AND service_id IS NOT NULL GROUP BY ALL"""

SORTED_ORDER_DURATIONS = f"""
    SELECT if(grouping(branch) = 0, 'branch', 'national') AS level, branch, order_type,
           list_sort(list({leading_number("order_duration")})) AS hours
    FROM order_detail WHERE order_duration IS NOT NULL GROUP BY order_type, ROLLUP (branch)"""

EXACT_FALLOUT_COUNTS = """
    SELECT odp_name, count(*) AS fallouts FROM order_detail
    WHERE fallout_ts IS NOT NULL AND odp_name NOT IN ('', '-') GROUP BY odp_name"""

ACTIVE_SERVICE_BASE = f"""
    WITH events AS (
        FROM order_detail
        WHERE ps_ts IS NOT NULL AND service_id <> '' AND order_type IN ('NEW SALES', 'CHANGE', 'TERMINATE')),
    live AS (
        SELECT business_date, branch, service_id,
               if(regexp_full_match(price_package, '[0-9]{{1,9}}'), price_package::BIGINT, 0) AS price
        FROM {dates("2024-03-31")} JOIN events ON ps_ts::DATE <= business_date
        QUALIFY order_type <> 'TERMINATE' AND 1 = row_number() OVER (PARTITION BY business_date, service_id
            ORDER BY ps_ts DESC, last_update DESC, order_id DESC, order_type DESC, branch DESC, price_package DESC)),
    compared AS (
        SELECT business_date, branch, bool_or(today) AS now, bool_or(NOT today) AS before, max(price) AS price
        FROM (SELECT *, true AS today FROM live
              UNION ALL SELECT business_date + 1, branch, service_id, 0, false FROM live)
        GROUP BY business_date, branch, service_id)
    SELECT d.business_date, b.branch, count(*) FILTER (now) AS active, count(*) FILTER (now AND NOT before) AS gained,
           count(*) FILTER (before AND NOT now) AS lost, coalesce(sum(price), 0)::BIGINT AS monthly_fees
    FROM {dates()} d CROSS JOIN (SELECT DISTINCT branch FROM events) b
    LEFT JOIN compared c ON c.business_date = d.business_date AND c.branch IS NOT DISTINCT FROM b.branch
    GROUP BY 1, 2"""

_SLA_OUTCOMES = ("no_terms", "waived", "met", "late", "cancelled", "overdue", "pending")

SLA_COMPLIANCE = f"""
    WITH timed AS (
        SELECT *, CASE WHEN regexp_full_match(sla_duration, '[0-9]{{1,4}}')
                            AND sla_target_milestone IN ('IO', 'RE', 'PS')
                       THEN order_ts + to_hours(sla_duration::INTEGER) END AS deadline,
               CASE sla_target_milestone WHEN 'IO' THEN io_ts WHEN 'RE' THEN re_ts WHEN 'PS' THEN ps_ts END AS reached
        FROM order_detail WHERE region IN ('EAST', 'EST') AND order_ts IS NOT NULL),
    judged AS (
        SELECT *, CASE WHEN deadline IS NULL THEN 'no_terms' WHEN status_target_milestone = 'WAIVED' THEN 'waived'
                       WHEN reached <= deadline THEN 'met' WHEN reached > deadline THEN 'late'
                       WHEN process_state = 'CANCELLED' THEN 'cancelled'
                       WHEN deadline < TIMESTAMP '2024-06-04' THEN 'overdue' ELSE 'pending' END AS outcome
        FROM timed)
    SELECT *, met / nullif(met + late + overdue, 0) AS met_rate
    FROM (SELECT date_trunc('week', order_ts)::DATE AS week_start, wok, order_type, count(*) AS orders,
                 {", ".join(f"count(*) FILTER (outcome = '{name}') AS {name}" for name in _SLA_OUTCOMES)}
          FROM judged GROUP BY ALL)"""

PACKAGE_MIGRATION = """
    WITH changes AS (
        SELECT strftime(ps_ts, '%Y%m') AS periode, product_commercial_name_before AS from_product,
               product_commercial_name AS to_product,
               CASE WHEN regexp_full_match(price_package || ' ' || price_package_before, '[0-9]{1,9} [0-9]{1,9}')
                    THEN price_package::BIGINT - price_package_before::BIGINT END AS change
        FROM order_detail WHERE region IN ('EAST', 'EST') AND order_type = 'CHANGE' AND ps_ts IS NOT NULL),
    counted AS (
        SELECT periode, from_product, to_product, count(*) AS moves, count(*) FILTER (change > 0) AS upgrades,
               count(*) FILTER (change < 0) AS downgrades, count(*) FILTER (change = 0) AS same_price,
               count(*) FILTER (change IS NULL) AS unpriced, coalesce(sum(change), 0)::BIGINT AS fee_change
        FROM changes GROUP BY ALL)
    SELECT forth.*, forth.moves - coalesce(back.moves, 0) AS net_moves
    FROM counted forth LEFT JOIN counted back
      ON back.periode = forth.periode AND back.from_product IS NOT DISTINCT FROM forth.to_product
         AND back.to_product IS NOT DISTINCT FROM forth.from_product"""
