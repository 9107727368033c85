"""DuckDB SQL fragments that reimplement the operators with the default settings.

Each package's ``duckdb_sql`` module builds its reference queries from these. The SQL favours readability
over speed and shares no code with the Spark implementation, so tests can cross-check the two.
"""

IN_SCOPE = "region IN ('EAST', 'EST') AND order_type = 'NEW SALES'"
_TO_UPPER = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
SEGMENT = f"""CASE WHEN regexp_matches(translate(product_commercial_name, {_TO_UPPER}), 'ORBIT|EZNET') THEN 'ezw'
                   WHEN product_commercial_name IS NOT NULL THEN 'ih' END"""
SALES = f"(SELECT *, sto_co AS sto, {SEGMENT} AS segment FROM order_detail WHERE {IN_SCOPE})"
DAY = "DATE '2024-05-31'"

COUNT_NAMES = [
    f"{milestone}{segment}"
    for segment in ("", "_ih", "_ezw")
    for milestone in ("ps", "io", "re")
]
COUNTS = ", ".join(COUNT_NAMES)
MEASURES = f"{COUNTS}, target_io, drr_io, target_re, drr_re, target_ps, drr_ps"
TRACKED_COLUMNS = """order_id, service_id, region, branch, wok, sto_co, order_type, product_commercial_name, process_state,
             io_ts, re_ts, ps_ts, last_update"""
NEWEST_FIRST = "last_update DESC NULLS LAST, update_id DESC NULLS LAST"


def render_per_milestone(template: str) -> str:
    """Substitute each milestone for ``{m}`` in ``template`` and join the results with commas."""
    return ", ".join(
        template.replace("{m}", milestone) for milestone in ("io", "re", "ps")
    )


def dates(start_date: str = "2024-04-01", end_date: str = "2024-06-03") -> str:
    """Return a subquery with one ``business_date`` row per day in the inclusive range."""
    return f"(SELECT d::DATE AS business_date FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) t(d))"


def day_type(day: str) -> str:
    """Return SQL for the ``flag_days`` value of a date or timestamp."""
    return f"CASE WHEN isodow({day}) >= 6 THEN 'weekend' ELSE 'weekdays' END"


def closing_time(ts: str) -> str:
    """Return SQL for the closing timestamp of the date that ``ts`` falls on."""
    return f"({ts}::DATE + INTERVAL '30 hours 15 minutes')"


def normalize_text(text: str) -> str:
    """Return SQL that trims spaces and converts ASCII letters to upper case."""
    return f"translate(trim({text}, ' '), {_TO_UPPER})"


def leading_number(text: str) -> str:
    """Return SQL that parses a string's numeric prefix, defaulting to 0 and preserving nulls."""
    prefix = rf"regexp_extract({text}, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce(TRY_CAST({prefix} AS DOUBLE), 0) END"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded percentage, or 0 if the denominator is zero."""
    return f"CASE WHEN {denominator} <> 0 AND {numerator} <> 0 THEN {numerator}::DOUBLE / {denominator} * 100 ELSE 0 END"


def percent_text(numerator: str, denominator: str, digits: int = 1) -> str:
    """Return SQL that formats a percentage to ``digits`` decimals, rounded half up; ``0`` for a zero denominator."""
    value = percent(numerator, denominator)
    tie_rounded = f"CASE WHEN ({value} * {2 ** (digits + 1)}) % 1 = 0 THEN round({value}, {digits}) ELSE {value} END"
    return f"CASE WHEN {denominator} = 0 THEN '0' ELSE printf('%.{digits}f', {tie_rounded}) END"


def funnel_count_exprs(condition: str) -> str:
    """Return SQL for the nine funnel counts, filtered by ``condition`` with ``{ts}`` as the milestone timestamp."""
    exprs = []
    for name in COUNT_NAMES:
        segment_filter = f" AND segment = '{name[3:]}'" if name[3:] else ""
        exprs.append(
            f"count(*) FILTER ({condition.replace('{ts}', name[:2] + '_ts')}{segment_filter}) AS {name}"
        )
    return ", ".join(exprs)


def sum_exprs(columns: list[str]) -> str:
    """Return SQL that sums each column as a BIGINT, keeping its name and defaulting to 0."""
    return ", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in columns)


def milestone_events_sql(orders: str = SALES) -> str:
    """Return a subquery with one row per order and reached milestone, adding ``milestone`` and ``milestone_ts``."""
    selects = (
        f"SELECT *, '{name}' AS milestone, {name}_ts AS milestone_ts FROM {orders} WHERE {name}_ts IS NOT NULL"
        for name in ("io", "re", "ps")
    )
    return f"({' UNION ALL '.join(selects)})"


def scorecard_ctes(
    days: str = f"(SELECT {DAY} AS business_date)",
    regions: str = "(SELECT 'EAST' AS regional)",
    counted: str = f"SELECT * FROM reports, {SALES}",
) -> str:
    """Return a ``WITH`` clause defining ``cards`` and ``boards`` for each combination of ``days`` and ``regions``.

    ``counted`` is a query that joins each row of the ``reports`` CTE to the sales included in that report.
    """
    return f"""
    WITH reports AS (SELECT DISTINCT business_date, regional FROM {days}, {regions}),
    sto_counts AS (
        SELECT business_date, regional, branch, wok, sto, {funnel_count_exprs("{ts}::DATE = business_date")}
        FROM ({counted}) GROUP BY ALL),
    idle AS (
        SELECT DISTINCT r.*, branch, wok, sto, {", ".join(f"0::BIGINT AS {name}" for name in COUNT_NAMES)}
        FROM reports r JOIN territory t USING (regional)
        WHERE NOT EXISTS (FROM sto_counts c
                          WHERE c.business_date = r.business_date AND c.regional = r.regional AND c.sto = t.sto)),
    level_groups AS (
        SELECT business_date, regional, 'wok' AS level, wok AS name, sto, {COUNTS}
        FROM (FROM sto_counts UNION ALL FROM idle)
        UNION ALL SELECT business_date, regional, 'branch', branch, sto, {sum_exprs(COUNT_NAMES)}
        FROM sto_counts GROUP BY business_date, regional, branch, sto
        UNION ALL SELECT business_date, regional, 'branch', branch, sto, {COUNTS} FROM idle),
    totals AS (
        SELECT business_date, regional, level, name AS territory,
               if(level = 'wok', min(p.branch), name) AS branch, if(level = 'wok', name, NULL) AS wok,
               {sum_exprs(COUNT_NAMES)},
               {render_per_milestone("round_even(sum(" + leading_number("target_{m}") + "), 0)::BIGINT AS target_{m}")}
        FROM level_groups g
        LEFT JOIN (SELECT DISTINCT branch, wok, sto FROM territory) p ON g.sto = p.sto
        LEFT JOIN targets t ON p.sto = t.territory
            AND periode = strftime(business_date, '%Y%m') AND flag_days = {day_type("business_date")}
        GROUP BY business_date, regional, level, name),
    attained AS (
        SELECT *, {render_per_milestone("round_even(" + percent("{m}_ih", "target_{m}") + " * 10, 0) / 10 AS drr_{m}")}
        FROM totals),
    filled AS (SELECT * REPLACE ({render_per_milestone("coalesce(target_{m}, 0) AS target_{m}")}) FROM attained),
    cards AS (
        SELECT * REPLACE (
            {render_per_milestone("if(target_io > 0 AND target_ps > 0, target_{m}, 0) AS target_{m}")},
            {render_per_milestone("if(target_io > 0 AND target_ps > 0, drr_{m}, 0) AS drr_{m}")})
        FROM filled),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY business_date, regional, level, metric
            ORDER BY attainment DESC, drr_ps DESC, branch NULLS FIRST, wok NULLS FIRST)::INT AS position
        FROM (SELECT *, 'io' AS metric, target_io AS target, io AS actual, drr_io AS attainment FROM cards
              UNION ALL SELECT *, 'ps', target_ps, ps, drr_ps FROM cards)),
    boards AS (
        SELECT business_date, level, metric, position, territory, target, actual, attainment,
               coalesce(['gold', 'silver', 'bronze'][position], 'plain') AS tier,
               concat(coalesce(['🥇', '🥈', '🥉'][position], '🔹'), ' ', coalesce(territory, 'null'), ' (', target,
                      ' | ', actual, ' | ', replace(printf('%.1f%%', attainment), '.0%', '%'), ')') AS line
        FROM ranked)
    """
