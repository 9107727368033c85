"""DuckDB reference queries for the non-predicted parts of the model outputs, assuming default arguments."""

from funnelboard.operators.duckdb_sql import (
    SALES,
    dates,
    day_type,
    render_per_milestone,
)

_IN_TRAINING_PERIOD = "io_ts::DATE BETWEEN '2024-04-01' AND '2024-05-19'"
_INSTALLS = f"""(SELECT *, epoch(ps_ts - io_ts) / 3600 AS actual_hours FROM {SALES}
                 WHERE actual_hours > 0 AND actual_hours <= 720)"""

COMPLETION_OUTCOMES = f"""
    SELECT order_id, io_ts, CASE WHEN io_ts < '2024-05-28'
           THEN coalesce(ps_ts BETWEEN io_ts AND io_ts + INTERVAL 168 HOUR, false) END AS succeeded
    FROM {SALES} WHERE io_ts >= '2024-05-20'"""

ACTUAL_INSTALL_HOURS = (
    f"SELECT order_id, io_ts, actual_hours FROM {_INSTALLS} WHERE ps_ts >= '2024-05-20'"
)

MEDIAN_TRAINING_HOURS = (
    f"SELECT median(actual_hours) FROM {_INSTALLS} WHERE ps_ts < '2024-05-20'"
)

ACTUAL_AND_BASELINE_IO = f"""
    SELECT wok, business_date, count(*) FILTER (io_ts::DATE = business_date) AS actual_io,
           count(*) FILTER ({_IN_TRAINING_PERIOD}) / 49 AS baseline_io
    FROM {SALES}, {dates("2024-05-20", "2024-05-26")} GROUP BY 1, 2 HAVING baseline_io > 0"""

IO_AT_CUTOFFS = f"""
    SELECT wok, as_of, count(*) FILTER (io_ts BETWEEN as_of::DATE AND as_of) AS io_so_far,
           count(*) FILTER (io_ts::DATE = as_of::DATE) AS final_io
    FROM {SALES}, (SELECT business_date + to_minutes(h * 60 + 15) AS as_of
                   FROM {dates("2024-05-20")}, range(8, 22) hours(h))
    GROUP BY 1, 2 HAVING bool_or({_IN_TRAINING_PERIOD})"""

STO_FEATURES = f"""
    SELECT sto, count(*) AS io, count(ps_ts) / io AS ps_share,
           count(*) FILTER (ps_ts BETWEEN io_ts AND io_ts + INTERVAL 24 HOUR) / io AS fast_share,
           count(*) FILTER (segment = 'ezw') / io AS ezw_share
    FROM {SALES} WHERE io_ts IS NOT NULL AND sto IS NOT NULL GROUP BY sto HAVING io >= 5"""

HELD_OUT_FALLOUTS = """
    SELECT order_id, fallout_ts, fallout_category FROM order_detail
    WHERE fallout_ts IS NOT NULL AND c_engineermemo IS NOT NULL
      AND (fallout_ts >= '2024-05-20' OR fallout_category IS NULL)"""

PROPOSED_STO_TARGETS = f"""
    WITH daily AS (
        SELECT sto, business_date, {day_type("business_date")} AS flag_days,
               {render_per_milestone("count(*) FILTER ({m}_ts::DATE = business_date AND segment = 'ih') AS {m}")}
        FROM (SELECT DISTINCT sto FROM territory WHERE regional = 'EAST' AND sto IS NOT NULL)
        LEFT JOIN {SALES} USING (sto), {dates("2024-05-01", "2024-05-31")} GROUP BY ALL),
    ordinary AS (
        SELECT business_date, sum(io)::DOUBLE AS total, median(total) OVER (PARTITION BY flag_days) AS usual
        FROM daily GROUP BY business_date, flag_days QUALIFY abs(total - usual) <= usual / 4)
    SELECT sto AS territory, flag_days, count(*) AS ordinary_days, {render_per_milestone("avg({m}) * 1.1 AS target_{m}")}
    FROM daily JOIN ordinary USING (business_date) GROUP BY ALL"""
