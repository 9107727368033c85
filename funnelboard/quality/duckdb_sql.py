"""DuckDB reference queries for the data quality checks with their default arguments."""

from funnelboard.operators.duckdb_sql import (
    COUNT_NAMES,
    MEASURES,
    NEWEST_FIRST,
    SALES,
    TRACKED_COLUMNS,
    closing_time,
    day_type,
    render_per_milestone,
    leading_number,
    percent,
    sum_exprs,
    normalize_text,
)
from funnelboard.plans.duckdb_sql import DATED_RUNS, WOK_SCORECARD
from funnelboard.sources.schemas import SCHEMAS

_LATEST_ROW = f"""row_number() OVER (
    PARTITION BY order_id ORDER BY last_update DESC, {TRACKED_COLUMNS.replace(",", " DESC,")} DESC) = 1"""

ORDER_VALIDATION = """
    FROM (SELECT order_id, service_id, sto_co, last_update, concat_ws(',',
              CASE WHEN order_id IS NULL THEN 'no_order_id' END,
              CASE WHEN count(order_id) OVER (PARTITION BY order_id) > 1 THEN 'repeated_id' END,
              CASE WHEN NOT EXISTS (FROM territory WHERE sto = sto_co) THEN 'unknown_sto' END,
              CASE WHEN product_commercial_name IS NULL OR product_commercial_name = '' THEN 'no_product' END,
              CASE WHEN re_ts IS NOT NULL AND io_ts IS NULL OR ps_ts IS NOT NULL AND re_ts IS NULL
                   THEN 'skipped_milestone' END,
              CASE WHEN io_ts < order_ts OR re_ts < io_ts OR ps_ts < re_ts THEN 'out_of_order' END,
              CASE WHEN io_ts > last_update OR re_ts > last_update OR ps_ts > last_update THEN 'after_update' END
          ) AS reasons FROM order_detail)
    WHERE reasons <> ''"""

HIERARCHY_MISMATCH_AUDIT = f"""
    SELECT *, CASE WHEN territory_paths = 0 THEN 'unknown_sto'
                   WHEN NOT EXISTS (FROM territory t WHERE t.sto = p.sto AND t.branch IS NOT DISTINCT FROM p.branch
                                    AND t.wok IS NOT DISTINCT FROM p.wok) THEN 'other_path'
                   WHEN territory_paths > 1 THEN 'ambiguous'
                   WHEN NOT EXISTS (FROM territory t WHERE t.sto = p.sto AND regional = 'EAST') THEN 'other_region'
                   ELSE 'ok' END AS status
    FROM (SELECT branch, wok, sto, count(*) AS order_rows, count(*) OVER (PARTITION BY sto) AS order_paths,
                 (SELECT count(*) FROM (SELECT DISTINCT branch, wok FROM territory t WHERE t.sto = s.sto))
                 AS territory_paths
          FROM {SALES} s GROUP BY branch, wok, sto) p"""

TARGET_COVERAGE_AUDIT = rf"""
    WITH expected AS (
        SELECT DISTINCT sto, periode, day_types.flag_days
        FROM territory, (SELECT DISTINCT periode FROM targets), (VALUES ('weekdays'), ('weekend')) day_types(flag_days)
        WHERE sto IS NOT NULL AND regexp_full_match(periode, '[0-9]{{6}}')),
    issues AS (
        SELECT sto, periode, flag_days,
               CASE WHEN count(*) = count(listed) THEN 'unexpected'
                    WHEN count(listed) = 0 THEN 'missing'
                    WHEN count(listed) > 1 THEN 'repeated'
                    WHEN NOT bool_or(coalesce(regexp_full_match(target_io, '[0-9]+(\.[0-9]+)?')
                                          AND regexp_full_match(target_re, '[0-9]+(\.[0-9]+)?')
                                          AND regexp_full_match(target_ps, '[0-9]+(\.[0-9]+)?'), false))
                        THEN 'malformed'
                    WHEN bool_or(TRY_CAST(target_io AS DOUBLE) = 0 OR TRY_CAST(target_ps AS DOUBLE) = 0) THEN 'zero'
               END AS issue,
               count(listed) AS target_rows
        FROM (FROM expected UNION ALL BY NAME SELECT *, t.territory AS sto, true AS listed FROM targets t)
        GROUP BY 1, 2, 3)
    SELECT *, (SELECT count(*) FROM {SALES} s WHERE s.sto = i.sto AND strftime(io_ts, '%Y%m') = i.periode
               AND {day_type("io_ts")} = i.flag_days) AS io_rows
    FROM issues i WHERE issue IS NOT NULL"""

EXTRACT_SCORECARD_RECONCILIATION = f"""
    SELECT io_ts::DATE AS io_date, count(*) AS io_rows,
           sum(if(paths = 0, 1, paths * greatest(target_rows, 1)))::BIGINT AS scorecard_io,
           scorecard_io - io_rows AS fanout_extra,
           count(DISTINCT [service_id]) AS extract_rows,
           greatest(count(*) - count(service_id) - 1, 0) AS null_service_dropped,
           count(service_id) - count(DISTINCT service_id) AS repeat_service_dropped
    FROM (SELECT io_ts, service_id,
                 (SELECT count(*) FROM (SELECT DISTINCT branch, wok FROM territory t WHERE t.sto = s.sto)) AS paths,
                 (SELECT count(*) FROM targets t WHERE t.territory = s.sto AND periode = strftime(io_ts, '%Y%m')
                  AND flag_days = {day_type("io_ts")}) AS target_rows
          FROM {SALES} s WHERE io_ts IS NOT NULL)
    GROUP BY 1"""

FEED_DELAY_AUDIT = f"""
    WITH hours AS (
        SELECT date_trunc('hour', last_update) AS hour_start, count(*) AS changes, sum(copies - 1)::BIGINT AS repeats,
               count(*) FILTER (arrived > last_update + INTERVAL 1 HOUR) AS delayed,
               count(*) FILTER (arrived > {closing_time("last_update")}) AS after_closing,
               max(epoch_us(arrived) - epoch_us(last_update)) / 60e6 AS longest_minutes
        FROM (SELECT last_update, min(received_ts) AS arrived, count(*) AS copies FROM order_updates
              WHERE order_id IS NOT NULL AND last_update IS NOT NULL GROUP BY order_id, last_update)
        GROUP BY 1)
    SELECT hours.*,
           CASE WHEN hour_start + INTERVAL 1 HOUR > (SELECT min(received_ts) FROM order_updates)
                THEN late > 0.5
                     AND pow(pow(usual / late, late) * pow((1 - usual) / (1 - late), 1 - late), changes) < 1e-6
           END AS outage
    FROM hours, (SELECT delayed / changes AS late),
         (SELECT coalesce((sum(delayed) + 1) / (sum(changes) + 2), 0.5) AS usual
          FROM hours WHERE 2 * delayed <= changes)"""

FEED_TABLE_DRIFT = f"""
    SELECT if(f.order_id IS NULL, t.last_update, f.last_update)::DATE AS change_date,
           CASE WHEN t.order_id IS NULL THEN 'missing_from_table'
                WHEN f.order_id IS NULL THEN 'missing_from_feed'
                WHEN coalesce(t.last_update, '-infinity') < f.last_update THEN 'table_behind'
                WHEN coalesce(f.last_update, '-infinity') < t.last_update THEN 'feed_behind'
                WHEN f IS DISTINCT FROM t THEN 'conflict' ELSE 'same' END AS status,
           count(*) AS orders
    FROM (SELECT {TRACKED_COLUMNS} FROM order_updates WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}) = 1) f
    FULL JOIN (SELECT {TRACKED_COLUMNS} FROM order_detail WHERE order_id IS NOT NULL QUALIFY {_LATEST_ROW}) t
        ON f.order_id = t.order_id,
    (SELECT min(received_ts) AS began, max(received_ts) AS ended FROM order_updates)
    WHERE f.order_id IS NOT NULL OR t.last_update BETWEEN began AND ended
    GROUP BY 1, 2"""

_UNREPORTED_COUNT = f"""(SELECT count(*) FROM {SALES} WHERE {{m}}_ts::DATE = business_date AND NOT closed
                   AND {{m}}_ts > coalesce(last_as_of, '-infinity')) AS unreported_{{m}}"""

MISSED_RUN_AUDIT = f"""
    SELECT *, {render_per_milestone(_UNREPORTED_COUNT)}
    FROM (SELECT business_date,
                 15 - count(DISTINCT hour(run_ts)) FILTER (
                     run_kind = 'scheduled' AND minute(run_ts) = 15 AND (is_closing OR hour(run_ts) >= 10))::INT
                 AS missed_slots, coalesce(bool_or(is_closing), false) AS closed, max(as_of) AS last_as_of
          FROM (SELECT unnest(generate_series(min(run_ts)::DATE, max(run_ts)::DATE, INTERVAL 1 DAY))::DATE
                AS business_date FROM report_runs)
          LEFT JOIN {DATED_RUNS} USING (business_date) GROUP BY 1)"""

MISSING_STO_REPAIR = r"""
    WITH parsed AS (
        SELECT order_id, sto_co, longitude, latitude,
               TRY_CAST(longitude AS DOUBLE) AS lon, TRY_CAST(latitude AS DOUBLE) AS lat,
               regexp_full_match(longitude, '-?0*((1[0-7][0-9]|[0-9]{1,2})(\.[0-9]+)?|180(\.0+)?)')
               AND regexp_full_match(latitude, '-?0*([1-8]?[0-9](\.[0-9]+)?|90(\.0+)?)')
               AND regexp_matches(longitude || latitude, '[1-9]') AS placed
        FROM order_detail),
    pairs AS (
        SELECT o.lon, o.lat, a.sto_co, 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.lat - o.lat) / 2) ** 2
                   + cos(radians(o.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - o.lon) / 2) ** 2))) AS metres
        FROM (SELECT DISTINCT lon, lat FROM parsed WHERE placed AND coalesce(sto_co, '') = '') o,
             (FROM parsed WHERE placed AND sto_co <> '' AND sto_co IN (SELECT sto FROM territory)) a),
    proposals AS (
        SELECT lon, lat, true AS placed, min(sto_co) AS proposed_sto, min(metres) AS distance_m
        FROM (FROM pairs QUALIFY metres <= min(metres) OVER (PARTITION BY lon, lat) + 0.001) GROUP BY 1, 2)
    SELECT order_id, longitude, latitude, proposed_sto, distance_m
    FROM parsed LEFT JOIN proposals USING (lon, lat, placed) WHERE coalesce(sto_co, '') = ''
    """


def _normalize_codes(*columns: str) -> str:
    return ", ".join(f"{normalize_text(name)} AS {name}" for name in columns)


def _unpivot_measures(scorecard_sql: str) -> str:
    totals = sum_exprs([*COUNT_NAMES, "target_io", "target_re", "target_ps"])
    attainments = render_per_milestone(
        "round_even(" + percent("{m}_ih", "target_{m}") + " * 10, 0) / 10 AS drr_{m}"
    )
    merged = f"SELECT *, {attainments} FROM (SELECT {_normalize_codes('wok')}, {totals} FROM ({scorecard_sql}) GROUP BY 1)"
    return f"(UNPIVOT (SELECT wok, COLUMNS(* EXCLUDE wok)::DOUBLE FROM ({merged})) ON {MEASURES})"


_CLEANED_SCORECARD = f"""
    WITH order_detail AS (
        SELECT * REPLACE ({_normalize_codes("region", "order_type", "branch", "wok", "sto_co")})
        FROM (FROM main.order_detail QUALIFY order_id IS NULL OR {_LATEST_ROW})),
    territory AS (
        FROM (SELECT {_normalize_codes("regional", "branch", "wok", "sto")} FROM main.territory WHERE sto IS NOT NULL)
        GROUP BY regional, branch, wok, sto
        QUALIFY row_number() OVER (PARTITION BY sto ORDER BY count(*) DESC, list_count([regional, branch, wok]) DESC,
                                   regional NULLS FIRST, branch NULLS FIRST, wok NULLS FIRST) = 1),
    targets AS (
        SELECT {_normalize_codes("territory")}, regexp_replace(periode, '[^0-9]', '', 'g') AS periode,
               lower(trim(flag_days, ' ')) AS flag_days,
               {render_per_milestone("max(" + leading_number("target_{m}") + ")::VARCHAR AS target_{m}")}
        FROM main.targets GROUP BY 1, 2, 3)
    FROM ({WOK_SCORECARD})"""

SCORECARD_CLEANING_IMPACT = f"""
    SELECT coalesce(p.wok, c.wok) AS wok, coalesce(p.name, c.name) AS measure,
           coalesce(p.value, 0) AS published, coalesce(c.value, 0) AS cleaned
    FROM {_unpivot_measures(WOK_SCORECARD)} p
    FULL JOIN {_unpivot_measures(_CLEANED_SCORECARD)} c ON p.wok IS NOT DISTINCT FROM c.wok AND p.name = c.name
    WHERE published <> cleaned"""


def _exact_profile_sql(name: str, is_string: bool) -> str:
    blank_count = (
        f"count(*) FILTER (regexp_full_match({name}, ' *'))"
        if is_string
        else "NULL::BIGINT"
    )
    max_length = f"max(length({name}))" if is_string else "NULL"
    return f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
                      {blank_count} AS blank_count, {max_length}::INT AS max_length, count(DISTINCT {name}) AS distinct_values
               FROM order_detail"""


# Exact column statistics, used as the baseline for the approximate distinct counts.
EXACT_COLUMN_PROFILE = " UNION ALL ".join(
    _exact_profile_sql(column.name, column.dataType.typeName() == "string")
    for column in SCHEMAS["order_detail"]
)
