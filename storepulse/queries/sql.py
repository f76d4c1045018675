"""Shared DuckDB SQL fragments, written for clarity rather than performance."""

from storepulse.functions.time import MIN_EPOCH_SECOND, MAX_EPOCH_SECOND

HAS_VALID_TIME = f"epoch_s BETWEEN {MIN_EPOCH_SECOND} AND {MAX_EPOCH_SECOND}"
HAS_VALID_TIME_MS = (
    f"epoch_ms BETWEEN {MIN_EPOCH_SECOND * 1000} AND {MAX_EPOCH_SECOND * 1000 + 999}"
)


def floor_to(expr: str, step: int) -> str:
    """Return SQL that rounds ``expr`` down to a multiple of ``step``."""
    return f"(CAST(floor(({expr}) / {step}) AS BIGINT) * {step})"


def ts(epoch_s: str = "epoch_s") -> str:
    """Return SQL that converts epoch seconds to a timestamp."""
    return f"make_timestamp(CAST({epoch_s} AS BIGINT) * 1000000)"


def day(epoch_s: str = "epoch_s") -> str:
    """Return SQL that converts epoch seconds to a date."""
    return f"CAST({ts(floor_to(epoch_s, 86400))} AS DATE)"


def hour_end(epoch_s: str = "epoch_s") -> str:
    """Return SQL for the end timestamp of the hour containing ``epoch_s``."""
    return ts(f"{floor_to(epoch_s, 3600)} + 3600")


def explode_windows(relation: str, size_s: int, slide_s: int) -> str:
    """Return a subquery that repeats each row per sliding window containing it, with the window end as ``end_s``."""
    last_window_start = floor_to("epoch_s", slide_s)
    return f"(SELECT *, unnest(range({last_window_start} + {size_s}, epoch_s, -{slide_s})) AS end_s FROM {relation})"


def top_five(windowed_relation: str, key: str, *group_cols: str) -> str:
    """Return a query for the five most frequent keys per window and group of an :func:`explode_windows` subquery."""
    return f"""
        SELECT {ts("end_s")} AS window_end, {", ".join((*group_cols, key))}, count(*) AS views,
            CAST(row_number() OVER (PARTITION BY {", ".join(("end_s", *group_cols))} ORDER BY count(*) DESC, {key}) AS INT)
                AS rank
        FROM {windowed_relation}
        GROUP BY {", ".join(("end_s", *group_cols, key))}
        QUALIFY rank <= 5
    """


def percentiles(list_col: str, *percents: int) -> str:
    """Return SQL for one ``p<percent>_s`` column per percentile of a sorted list, without interpolation."""
    return ", ".join(
        f"{list_col}[({percent} * len({list_col}) + 99) // 100] AS p{percent}_s"
        for percent in percents
    )


def is_valid_csv_id(position: int, sql_type: str = "BIGINT") -> str:
    """Return SQL that checks whether the field at 1-based ``position`` in list ``f`` is a valid ``sql_type`` ID."""
    return f"(regexp_full_match(f[{position}], '[+-]?[0-9]+') AND TRY_CAST(f[{position}] AS {sql_type}) IS NOT NULL)"


VIEWS = f"(SELECT * FROM user_behavior WHERE behavior = 'pv' AND {HAS_VALID_TIME})"
ITEM_VIEWS = f"(SELECT * FROM {VIEWS} WHERE item_id IS NOT NULL)"
USER_VIEWS = f"(SELECT * FROM {VIEWS} WHERE user_id IS NOT NULL)"

NUMBERED_CLICKS = f"""(
    SELECT *, {day()} AS day, CAST(row_number() OVER (
        PARTITION BY user_id, ad_id, {day()} ORDER BY epoch_s, province NULLS LAST, city NULLS LAST
    ) AS INT) AS ordinal
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND {HAS_VALID_TIME}
)"""

VALID_ORDER_EVENTS = f"""(
    SELECT * FROM order_events WHERE event_type IN ('create', 'pay') AND order_id IS NOT NULL AND {HAS_VALID_TIME}
)"""

ORDER_STATUS = """
    CASE WHEN create_s IS NULL THEN 'pay_without_create' WHEN pay_s < create_s + 900 THEN 'paid' ELSE 'timeout' END
"""

ORDER_TIMES = """
    min(epoch_s) FILTER (event_type = 'create') AS create_s, min(epoch_s) FILTER (event_type = 'pay') AS pay_s
"""

ORDERS = f"""(
    SELECT *, {ORDER_STATUS} AS status FROM (SELECT order_id, {ORDER_TIMES} FROM {VALID_ORDER_EVENTS} GROUP BY order_id)
)"""

REQUESTS = r"""(
    SELECT line_id, arrival_ms, f[1] AS ip, f[2] AS user_id, f[6] AS method, f[7] AS url,
        CAST(epoch(moment) AS BIGINT) AS epoch_s
    FROM (
        SELECT *, string_split(line, ' ') AS f, regexp_replace(f[4], '^(\d\d/\d\d/)(\d\d:)', '\120\2') AS written,
            try_strptime(written, '%d/%m/%Y:%H:%M:%S') AS moment
        FROM access_log
    )
    WHERE f[7] != '' AND year(moment) >= 1 AND strftime(moment, '%d/%m/%Y:%H:%M:%S') = written
)"""

VALIDATED_LINES = f"""(
    SELECT *, string_split(line, ',') AS f,
        CASE WHEN feed IN ('user_behavior', 'ad_clicks') THEN 5 WHEN feed IN ('logins', 'order_events') THEN 4
            WHEN feed = 'receipts' THEN 3 END AS width,
        TRY_CAST(f[width] AS BIGINT) AS epoch_s,
        CASE
            WHEN width IS NULL THEN 'unknown_feed'
            WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN len(f) < width THEN 'too_few_fields'
            WHEN width > 3 AND NOT {is_valid_csv_id(1)} OR width > 4 AND NOT {is_valid_csv_id(2)} THEN 'bad_id'
            WHEN feed = 'user_behavior' AND NOT {is_valid_csv_id(3, "INT")} THEN 'bad_id'
            WHEN NOT regexp_full_match(f[width], '[0-9]{{1,10}}') THEN 'bad_time'
        END AS reason
    FROM csv_lines
)"""
