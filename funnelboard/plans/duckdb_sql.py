"""DuckDB SQL equivalents of the report queries, using their default arguments."""

from funnelboard.operators.duckdb_sql import (
    COUNT_NAMES,
    COUNTS,
    DAY,
    IN_SCOPE,
    MEASURES,
    SALES,
    SEGMENT,
    TRACKED_COLUMNS,
    day_type,
    render_per_milestone,
    milestone_events_sql,
    leading_number,
    funnel_count_exprs,
    percent,
    percent_text,
    scorecard_ctes,
    sum_exprs,
)
from funnelboard.sources.schemas import ORDER_COLUMNS, SCHEMAS

_SCORECARD_CTES = scorecard_ctes()
_SUM_COLUMNS = [*COUNT_NAMES, "target_io", "target_re", "target_ps"]

WOK_SCORECARD = (
    f"{_SCORECARD_CTES} SELECT branch, wok, {MEASURES} FROM cards WHERE level = 'wok'"
)

BRANCH_SCORECARD = (
    f"{_SCORECARD_CTES} SELECT branch, {MEASURES} FROM cards WHERE level = 'branch'"
)

ALL_REGION_SCORECARDS = (
    scorecard_ctes(
        regions="(SELECT regional FROM territory WHERE regional <> 'EST')",
        counted=f"""SELECT *, sto_co AS sto, {SEGMENT} AS segment FROM reports JOIN order_detail
                    ON regional = if(region = 'EST', 'EAST', region) AND order_type = 'NEW SALES'""",
    )
    + f"SELECT regional, branch, wok, {MEASURES} FROM cards WHERE level = 'wok'"
)

DAY_ONLY_SCORECARD = (
    scorecard_ctes(
        counted=f"FROM reports, {SALES} WHERE business_date IN (io_ts::DATE, re_ts::DATE, ps_ts::DATE)"
    )
    + f"SELECT branch, wok, {MEASURES} FROM cards WHERE level = 'wok'"
)

IDLE_TERRITORIES = f"""
    SELECT DISTINCT branch, wok, sto FROM territory t
    WHERE regional = 'EAST' AND NOT EXISTS (FROM order_detail WHERE {IN_SCOPE} AND sto_co = t.sto)"""

TARGET_ROLLUP = f"""
    SELECT regional, wok, periode, flag_days, count(*) AS target_rows,
           {render_per_milestone("round_even(sum(" + leading_number("target_{m}") + "), 0)::BIGINT AS target_{m}")}
    FROM (SELECT DISTINCT * FROM territory) p JOIN targets t ON t.territory = p.sto GROUP BY 1, 2, 3, 4"""

FUNNEL_CONVERSION = f"""
    SELECT *, {percent("ps", "io")} AS ps_per_io, {percent("ps", "re")} AS ps_per_re
    FROM (SELECT milestone_ts::DATE AS business_date, level,
                 CASE level WHEN 'region' THEN 'EST' WHEN 'branch' THEN branch ELSE wok END AS territory,
                 {render_per_milestone("count(*) FILTER (milestone = '{m}') AS {m}")}
          FROM {milestone_events_sql()}, (VALUES ('region'), ('branch'), ('wok')) levels(level) GROUP BY ALL)"""

VOLUME_RANK = f"""
    SELECT *, rank() OVER (PARTITION BY level ORDER BY order_rows DESC) AS rnk
    FROM (SELECT 'sto' AS level, branch, wok, sto, count(*) AS order_rows FROM {SALES} GROUP BY branch, wok, sto
          UNION ALL SELECT 'branch', branch, NULL, NULL, count(*) FROM {SALES} GROUP BY branch)"""

MATRIX_NUMBERS = f"""{_SCORECARD_CTES}
    SELECT business_date, row_number() OVER (ORDER BY section, branch NULLS FIRST, wok NULLS FIRST)::INT AS row_no,
           row_kind, territory, {", ".join(_SUM_COLUMNS)}, drr_io, drr_ps
    FROM (SELECT if(level = 'branch', 3, 5) AS section, level AS row_kind, * FROM cards
          UNION ALL BY NAME
          SELECT business_date, 1 AS section, 'region' AS row_kind, 'EST' AS territory, {sum_exprs(_SUM_COLUMNS)}
          FROM cards WHERE level = 'branch' GROUP BY business_date
          UNION ALL BY NAME
          SELECT DISTINCT business_date, if(level = 'branch', 2, 4) AS section, 'heading' AS row_kind,
                 upper(level) AS territory
          FROM cards)"""


def _percent_label(numerator: str, denominator: str) -> str:
    return f"{percent_text(numerator, denominator)} || '%'"


def _attainment_cell(milestone: str, non_region_expr: str) -> str:
    return f"if(row_kind = 'region', {_percent_label(f'{milestone}_ih', f'target_{milestone}')}, {non_region_expr})"


PERFORMANCE_MATRIX = f"""
    SELECT row_no, row_kind, territory, if(row_kind = 'heading', '', COLUMNS('^(io|re|ps)_')::VARCHAR)
    FROM (SELECT row_no, row_kind, territory,
                 target_io AS io_ih6k, io_ezw, io_ih AS io_sales_ih, io AS io_total,
                 {_attainment_cell("io", "replace(printf('%.1f%%', drr_io), '.0%', '%')")} AS io_ih6k_ach,
                 target_re AS re_ih6k, re_ezw, re_ih AS re_sales_ih, re AS re_total,
                 {_attainment_cell("re", _percent_label("re", "target_re"))} AS re_ih6k_ach,
                 target_ps AS ps_ih6k, ps_ezw, ps_ih AS ps_sales_ih, ps AS ps_total,
                 {_attainment_cell("ps", "replace(printf('%.1f%%', drr_ps), '.0%', '%')")} AS ps_ach_ih6k,
                 {_percent_label("ps", "io")} AS ps_io_ps, {_percent_label("ps", "re")} AS ps_re_ps
          FROM ({MATRIX_NUMBERS}))"""

MATRIX_CELL_BANDS = f"""
    SELECT row_no, column_name, territory,
           CASE WHEN territory = 'NATIONAL' THEN 'national'
                WHEN territory LIKE '%BRANCH%' OR territory LIKE '%WOK%' THEN 'heading' ELSE 'normal' END AS row_style,
           value,
           CASE WHEN NOT ends_with(value, '%') THEN if(value = '0', 'red', 'neutral')
                WHEN rtrim(value, '%')::DOUBLE < 50 THEN 'red'
                WHEN rtrim(value, '%')::DOUBLE < 100 THEN 'amber' ELSE 'green' END AS band
    FROM (UNPIVOT ({PERFORMANCE_MATRIX}) ON COLUMNS('^(io|re|ps)_') INTO NAME column_name VALUE value)"""

ATTAINMENT_LEADERBOARD = (
    f"{_SCORECARD_CTES} SELECT * EXCLUDE (business_date) FROM boards"
)

RUN_TIMES = """
    SELECT *, run_ts - INTERVAL 2 HOUR AS as_of, run_ts::DATE::TIMESTAMP AS day_start,
           run_ts::DATE + TIME '23:59:59' AS day_end
    FROM report_runs"""

DATED_RUNS = f"""(
    SELECT *, strftime(run_ts, '%H:%M') = '08:15' AS is_closing, run_ts::DATE - is_closing::INT AS business_date
    FROM ({RUN_TIMES}))"""

REPORTING_CALENDAR = f"""
    SELECT run_id, is_closing, business_date, strftime(business_date, '%Y%m') AS periode,
           {day_type("business_date")} AS flag_days, as_of, day_start, day_end
    FROM {DATED_RUNS}"""


def _board(metric: str, level: str) -> str:
    return f"""(SELECT string_agg(line, chr(10) ORDER BY position) FROM boards b
                WHERE b.business_date = r.business_date AND metric = '{metric}' AND level = '{level}')
               AS {metric}_{level}_board"""


_BRANCH_SUMS = f"(SELECT business_date, {sum_exprs(_SUM_COLUMNS)} FROM cards WHERE level = 'branch' GROUP BY business_date)"
_ATTAINMENT_EXPRS = f"""{percent("io", "target_io")} AS ach_io, {percent("ps", "target_ps")} AS ach_ps,
                {render_per_milestone(percent("{m}_ih", "target_{m}") + " AS ach_{m}_ih")}"""

PERFORMANCE_DIGEST = f"""{scorecard_ctes(DATED_RUNS)}
    SELECT run_id, r.business_date,
           if(is_closing, r.business_date || ' (Closing)', strftime(as_of, '%Y-%m-%d %H:%M:%S WIB')) AS heading,
           io, target_io, {percent_text("io", "target_io")} AS io_ach,
           ps, target_ps, {percent_text("ps", "target_ps")} AS ps_ach, {percent_text("ps", "io", 2)} AS io_to_ps,
           {_board("io", "branch")}, {_board("io", "wok")}, {_board("ps", "branch")}, {_board("ps", "wok")}
    FROM {DATED_RUNS} r JOIN {_BRANCH_SUMS} USING (business_date)"""

ON_DEMAND_REPORTS = f"""{scorecard_ctes(DATED_RUNS)}
    SELECT *, {_ATTAINMENT_EXPRS}
    FROM (SELECT run_id, business_date, {sum_exprs(_SUM_COLUMNS)}
          FROM {DATED_RUNS} LEFT JOIN {_BRANCH_SUMS} USING (business_date) WHERE run_kind = 'manual' GROUP BY 1, 2)"""

HOURLY_SNAPSHOTS = f"""
    SELECT run_id, wok, business_date, is_closing,
           {funnel_count_exprs("{ts}::DATE = business_date AND (is_closing OR {ts} <= as_of)")}
    FROM {DATED_RUNS}, {SALES} WHERE run_kind = 'scheduled' GROUP BY ALL"""

BOUND_REPORT_QUERY = f"""
    SELECT request_no, branch, wok, sto_co AS sto, {funnel_count_exprs("{ts}::DATE = day")}
    FROM (VALUES (1, {DAY}, 'EAST', 'NEW SALES'), (2, DATE '2024-05-30', 'WEST', 'NEW SALES'),
                 (3, {DAY}, 'EAST', 'CHANGE'), (4, {DAY}, 'EAST'' OR ''1''=''1', 'NEW SALES'))
         requests(request_no, day, region, order_type)
    JOIN (SELECT *, {SEGMENT} AS segment FROM order_detail) USING (region, order_type) GROUP BY ALL"""

ONE_ROW_PER_SERVICE = """
    SELECT service_id, order_id, last_update, order_type, process_state, sto_co, product_commercial_name,
           count(*) OVER (PARTITION BY service_id) AS source_rows
    FROM order_detail
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY last_update DESC, order_id DESC, order_type DESC,
                               process_state DESC, sto_co DESC, product_commercial_name DESC) = 1"""

_FORMATS = {"timestamp_ntz": "%Y-%m-%d %H:%M:%S", "date": "%Y-%m-%d"}
_FORMATTED_TIME_EXPRS = {
    column.name: f"strftime({column.name}, '{_FORMATS[column.dataType.typeName()]}')"
    for column in SCHEMAS["order_detail"]
    if column.dataType.typeName() in _FORMATS
}
_EXTRACT_EXPRS = (
    {name: name for name in ORDER_COLUMNS}
    | _FORMATTED_TIME_EXPRS
    | {"order_duration": leading_number("order_duration")}
)
_EXTRACT_SELECT_LIST = ", ".join(
    f"{expr} AS {name}" for name, expr in _EXTRACT_EXPRS.items()
)

DATED_EXTRACTS = f"""(
    SELECT io_ts::DATE AS io_date, {_EXTRACT_SELECT_LIST}
    FROM (FROM order_detail WHERE {IN_SCOPE} AND io_ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY io_ts::DATE, service_id
              ORDER BY last_update DESC, order_id DESC, {" DESC, ".join(ORDER_COLUMNS)} DESC) = 1))"""

DAILY_ORDER_EXTRACT = (
    f"SELECT * EXCLUDE (io_date) FROM {DATED_EXTRACTS} WHERE io_date = {DAY}"
)

EXTRACT_CELLS = f"SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({DAILY_ORDER_EXTRACT})"

SCANNED_ORDERS = f"SELECT {TRACKED_COLUMNS} FROM order_detail"

ORDERS_IN_SCOPE = f"{SCANNED_ORDERS} WHERE {IN_SCOPE}"

ORDERS_OF_DAY = f"{SCANNED_ORDERS} WHERE io_ts::DATE = {DAY}"

ORDER_SEGMENTS = (
    f"SELECT order_id, product_commercial_name, {SEGMENT} AS segment FROM order_detail"
)

ORDER_DURATIONS = f"SELECT order_id, order_duration, {leading_number('order_duration')} AS hours FROM order_detail"

ORDER_TIMES_AS_TEXT = f"""
    SELECT order_id, {", ".join(f"{expr} AS {name}" for name, expr in _FORMATTED_TIME_EXPRS.items())} FROM order_detail"""

ORDERS_IN_EXTRACT_LAYOUT = f"SELECT {_EXTRACT_SELECT_LIST} FROM order_detail"

TERRITORY_PATHS = "SELECT DISTINCT branch, wok, sto FROM territory"

COUNTS_PER_STO = f"{_SCORECARD_CTES} SELECT branch, wok, sto, {COUNTS} FROM sto_counts"

COUNTS_PER_STO_BY_REQUEST = (
    f"SELECT * EXCLUDE (request_no) FROM ({BOUND_REPORT_QUERY}) WHERE request_no = 1"
)

COUNTS_WITH_IDLE_STOS = f"""{_SCORECARD_CTES}
    SELECT branch, wok, sto, {COUNTS}, business_date, idle
    FROM (SELECT *, false AS idle FROM sto_counts UNION ALL SELECT *, true FROM idle)"""

COUNTS_WITH_TERRITORY = f"""
    SELECT c.*, p.branch AS territory_branch, p.wok AS territory_wok, p.sto AS territory_sto
    FROM ({COUNTS_WITH_IDLE_STOS}) c LEFT JOIN ({TERRITORY_PATHS}) p ON c.sto = p.sto"""

COUNTS_WITH_TARGETS = f"""
    SELECT c.*, {render_per_milestone(leading_number("target_{m}") + " AS target_{m}")}
    FROM ({COUNTS_WITH_TERRITORY}) c
    LEFT JOIN targets t ON territory_sto = t.territory AND periode = '202405' AND flag_days = 'weekdays'"""

_TOTALS_COLUMNS = (
    f"business_date, level, territory, branch, wok, {', '.join(_SUM_COLUMNS)}"
)
_SCORECARD_COLUMNS = f"{_TOTALS_COLUMNS}, drr_io, drr_re, drr_ps"

TERRITORY_TOTALS = f"{_SCORECARD_CTES} SELECT {_TOTALS_COLUMNS} FROM totals"

TOTALS_WITH_ATTAINMENT = f"{_SCORECARD_CTES} SELECT {_SCORECARD_COLUMNS} FROM attained"

SCORECARDS_BEFORE_FILTER = f"{_SCORECARD_CTES} SELECT {_SCORECARD_COLUMNS} FROM filled"

SCORECARDS_AFTER_FILTER = f"{_SCORECARD_CTES} SELECT {_SCORECARD_COLUMNS} FROM cards"

WOKS_IN_DISPLAY_ORDER = f"""
    SELECT row_number() OVER (ORDER BY branch NULLS FIRST, wok NULLS FIRST)::INT AS position, branch, wok
    FROM ({WOK_SCORECARD})"""

REGION_SUMMARY = f"{_SCORECARD_CTES} SELECT *, {_ATTAINMENT_EXPRS} FROM {_BRANCH_SUMS}"

PUBLICATION_STATUS = f"""{_SCORECARD_CTES}
    SELECT if(count(DISTINCT level) = 2, 'published', 'no_data') AS status,
           count(*) FILTER (level = 'wok') AS wok_rows, count(*) FILTER (level = 'branch') AS branch_rows
    FROM cards"""

CONVERSION_LABELS = f"""
    SELECT * REPLACE ({_percent_label("ps", "io")} AS ps_per_io, {_percent_label("ps", "re")} AS ps_per_re)
    FROM ({FUNNEL_CONVERSION})"""

LEADERBOARD_RANKS = (
    f"{_SCORECARD_CTES} SELECT level, metric, position, territory, tier FROM boards"
)

LEADERBOARD_TEXTS = f"""{_SCORECARD_CTES}
    SELECT business_date, level, metric, {sum_exprs(["target", "actual"])},
           string_agg(line, chr(10) ORDER BY position) AS board
    FROM boards GROUP BY 1, 2, 3"""

_NOTICE = r"""printf(E'Hourly Sales Performance - %s WIB\n\nNo data found for the time range: %s 00:00:00 to %s.',
    strftime(as_of, '%Y-%m-%d %H:%M:%S'), run_ts::DATE::VARCHAR, strftime(as_of, '%Y-%m-%d %H:%M:%S'))"""

NO_DATA_NOTICE = f"""
    SELECT run_id, name AS region, run_ts::DATE::TIMESTAMP AS range_start, date_trunc('second', as_of) AS range_end,
           {_NOTICE} AS message
    FROM {DATED_RUNS}, (VALUES ('EAST', 'EST'), ('VOID', 'VOID')) settings(name, other_label)
    WHERE NOT EXISTS (FROM territory WHERE regional = settings.name)
      AND NOT EXISTS (FROM order_detail WHERE region IN (settings.name, other_label) AND order_type = 'NEW SALES')"""

REPORT_MESSAGE = f"""
    SELECT run_id, if(heading IS NULL, 'no_data', 'published') AS status,
           if(heading IS NULL, {_NOTICE}, concat_ws(chr(10), 'Hourly Sales Performance', heading,
               '', 'IO PERFORMANCE', printf('EST Today : %d IO (%d | %d | %s%%)', io, target_io, io, io_ach),
               '', 'Branch RANK (Trg | Act | %Ach)', io_branch_board, '', 'WOK RANK (Trg | Act | %Ach)', io_wok_board,
               '', 'PS PERFORMANCE', printf('EST : %d PS (%d | %d | %s%%)', ps, target_ps, ps, ps_ach),
               printf('EST IOtoPS : %s%%', io_to_ps),
               '', 'Branch RANK (Trg | Act | %Ach)', ps_branch_board, '', 'WOK RANK (Trg | Act | %Ach)', ps_wok_board
           )) AS message
    FROM {DATED_RUNS} LEFT JOIN ({PERFORMANCE_DIGEST}) USING (run_id)"""
