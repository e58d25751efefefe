"""DuckDB SQL that states what the jobs return, over the same Parquet tables.

Each table is a DuckDB view under its own name (``tick_messages``,
``candle_messages``, ``stored_candles`` ...).  Tests run these statements
next to the Spark jobs and compare the rows.  Times come out as UTC
timestamps without a zone.
"""

from __future__ import annotations

# Valid tick messages: a JSON object whose known fields have the right JSON
# types, with non-null source and symbol and an exact wire-format dateTime.
TICK_DECODE_SQL = r"""
WITH msg AS (
    SELECT DISTINCT "partition" AS _partition, "offset" AS _offset,
           timezone('UTC', "timestamp") AS _timestamp, decode(value) AS raw
    FROM tick_messages WHERE topic = 'ticks'
), valid_json AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS js FROM msg
), typed AS (
    SELECT _partition, _offset, _timestamp, raw,
        coalesce(json_type(js) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj
    FROM valid_json
), checked AS (
    SELECT _partition, _offset, _timestamp, raw, is_object,
        is_object
        AND coalesce(json_type(obj, '$.source') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(obj, '$.symbol') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(obj, '$.dateTime') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(obj, '$.receiveDateTime') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(obj, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.mid') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.askMarkup') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.bidMarkup') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.isTradable') IN ('BOOLEAN', 'NULL'), true)
        AND coalesce(json_type(obj, '$.number') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AS well_typed
    , obj FROM typed
), fields AS (
    SELECT _partition, _offset, _timestamp, raw, is_object, well_typed,
        CASE WHEN well_typed THEN json_extract_string(obj, '$.source') END AS source,
        CASE WHEN well_typed THEN json_extract_string(obj, '$.symbol') END AS symbol,
        CASE WHEN well_typed THEN TRY_CAST(json_extract_string(obj, '$.ask') AS DOUBLE) END AS ask,
        CASE WHEN well_typed THEN TRY_CAST(json_extract_string(obj, '$.bid') AS DOUBLE) END AS bid,
        CASE WHEN well_typed THEN TRY_CAST(json_extract_string(obj, '$.mid') AS DOUBLE) END AS mid,
        CASE WHEN well_typed THEN TRY_CAST(json_extract_string(obj, '$.askMarkup') AS DOUBLE) END AS ask_markup,
        CASE WHEN well_typed THEN TRY_CAST(json_extract_string(obj, '$.bidMarkup') AS DOUBLE) END AS bid_markup,
        CASE WHEN well_typed THEN TRY_CAST(json_extract_string(obj, '$.isTradable') AS BOOLEAN) END AS is_tradable,
        CASE WHEN well_typed THEN TRY_CAST(json_extract_string(obj, '$.number') AS BIGINT) END AS number,
        CASE WHEN well_typed AND regexp_full_match(json_extract_string(obj, '$.dateTime'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
             THEN try_strptime(json_extract_string(obj, '$.dateTime'), '%Y-%m-%dT%H:%M:%S.%g') END AS date_time,
        CASE WHEN well_typed AND regexp_full_match(json_extract_string(obj, '$.receiveDateTime'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
             THEN try_strptime(json_extract_string(obj, '$.receiveDateTime'), '%Y-%m-%dT%H:%M:%S.%g') END
             AS receive_date_time
    FROM checked
), classified AS (
    SELECT *,
        CASE WHEN raw IS NULL THEN 'null_value'
             WHEN NOT well_typed THEN 'malformed'
             WHEN source IS NULL OR symbol IS NULL THEN 'no_series'
             WHEN date_time IS NULL THEN 'no_event_time' END AS reason
    FROM fields
)
"""

TICK_COLUMNS_SQL = (
    "source, symbol, ask, bid, mid, ask_markup, bid_markup, is_tradable, number, "
    "date_time, receive_date_time"
)

TICKS_CTE = TICK_DECODE_SQL + ", ticks AS (SELECT * FROM classified WHERE reason IS NULL)\n"

# Valid candle versions of the bars_<grain> topics.
CANDLE_DECODE_SQL = r"""
WITH msg AS (
    SELECT DISTINCT topic, "partition" AS _partition, "offset" AS _offset,
           timezone('UTC', "timestamp") AS _timestamp, decode("key") AS kafka_key, decode(value) AS raw
    FROM candle_messages WHERE starts_with(topic, 'bars_')
), valid_json AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS js FROM msg
), typed AS (
    SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM valid_json
), checked AS (
    SELECT *,
        obj IS NOT NULL
        AND coalesce(json_type(obj, '$.SRC') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(obj, '$.SMB') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(obj, '$.WINDOW_START_TS') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(obj, '$.WINDOW_END_TS') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(obj, '$.OPEN') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.HIGH') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.LOW') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.CLOSE') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(obj, '$.VOLUME') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AS well_typed
    FROM typed
), fields AS (
    SELECT substr(topic, 6) AS grain, kafka_key,
        json_extract_string(obj, '$.SRC') AS source,
        json_extract_string(obj, '$.SMB') AS symbol,
        CASE WHEN regexp_full_match(json_extract_string(obj, '$.WINDOW_START_TS'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
             THEN try_strptime(json_extract_string(obj, '$.WINDOW_START_TS'), '%Y-%m-%dT%H:%M:%S.%g') END
             AS window_start_ts,
        CASE WHEN regexp_full_match(json_extract_string(obj, '$.WINDOW_END_TS'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
             THEN try_strptime(json_extract_string(obj, '$.WINDOW_END_TS'), '%Y-%m-%dT%H:%M:%S.%g') END
             AS window_end_ts,
        TRY_CAST(json_extract_string(obj, '$.OPEN') AS DOUBLE) AS open,
        TRY_CAST(json_extract_string(obj, '$.HIGH') AS DOUBLE) AS high,
        TRY_CAST(json_extract_string(obj, '$.LOW') AS DOUBLE) AS low,
        TRY_CAST(json_extract_string(obj, '$.CLOSE') AS DOUBLE) AS close,
        TRY_CAST(json_extract_string(obj, '$.VOLUME') AS BIGINT) AS volume,
        _partition, _offset, _timestamp
    FROM checked WHERE well_typed
), changelog AS (
    SELECT * FROM fields
    WHERE source IS NOT NULL AND symbol IS NOT NULL
      AND window_start_ts IS NOT NULL AND window_end_ts IS NOT NULL
)
"""


def window_start_sql(grain: str, col: str = "date_time") -> str:
    """DuckDB expression for the start of ``col``'s window of a grain."""
    if grain == "1week":
        return f"date_trunc('week', {col})"
    if grain == "1month":
        return f"date_trunc('month', {col})"
    minutes = {"1minute": 1, "5minute": 5, "10minute": 10, "15minute": 15, "30minute": 30,
               "1hour": 60, "3hour": 180, "4hour": 240, "1day": 1440}[grain]
    return f"time_bucket(INTERVAL '{minutes} minutes', {col}, TIMESTAMP '1970-01-01')"


def window_end_sql(grain: str, start: str) -> str:
    if grain == "1month":
        return f"({start} + INTERVAL '1 month')"
    if grain == "1week":
        return f"({start} + INTERVAL '7 days')"
    minutes = {"1minute": 1, "5minute": 5, "10minute": 10, "15minute": 15, "30minute": 30,
               "1hour": 60, "3hour": 180, "4hour": 240, "1day": 1440}[grain]
    return f"({start} + INTERVAL '{minutes} minutes')"


def candles_sql(grain: str, source: str = "ticks") -> str:
    """Arrival-ordered candles of a grain over a relation of decoded ticks."""
    ws = window_start_sql(grain)
    return f"""
    SELECT {ws} AS window_start_ts, {window_end_sql(grain, ws)} AS window_end_ts, source, symbol,
           first(mid ORDER BY _timestamp, _partition, _offset) FILTER (WHERE mid IS NOT NULL) AS open,
           max(mid) AS high, min(mid) AS low,
           last(mid ORDER BY _timestamp, _partition, _offset) FILTER (WHERE mid IS NOT NULL) AS close,
           count(*) AS volume
    FROM {source} GROUP BY ALL
    """


# Candles of each grain over the decoded ticks, first and last by arrival.
CANDLES_1MINUTE_SQL = TICKS_CTE + candles_sql("1minute")
CANDLES_5MINUTE_SQL = TICKS_CTE + candles_sql("5minute")
CANDLES_10MINUTE_SQL = TICKS_CTE + candles_sql("10minute")
CANDLES_15MINUTE_SQL = TICKS_CTE + candles_sql("15minute")
CANDLES_30MINUTE_SQL = TICKS_CTE + candles_sql("30minute")
CANDLES_1HOUR_SQL = TICKS_CTE + candles_sql("1hour")
CANDLES_3HOUR_SQL = TICKS_CTE + candles_sql("3hour")
CANDLES_4HOUR_SQL = TICKS_CTE + candles_sql("4hour")
CANDLES_1DAY_SQL = TICKS_CTE + candles_sql("1day")
CANDLES_1WEEK_SQL = TICKS_CTE + candles_sql("1week")
CANDLES_1MONTH_SQL = TICKS_CTE + candles_sql("1month")

TICK_ROW_SQL = TICK_COLUMNS_SQL + ", _partition, _offset, _timestamp"

# Valid ticks as typed rows.
TICK_DECODE_ROWS_SQL = TICKS_CTE + f"SELECT {TICK_ROW_SQL} FROM ticks"

# Undecodable tick messages with their first failing rule.
TICK_QUARANTINE_SQL = TICK_DECODE_SQL + """
SELECT _partition, _offset, _timestamp, raw, reason FROM classified WHERE reason IS NOT NULL
"""

# Rejected tick messages that are valid once quoted numbers and nearly right times are put right.
REJECTED_TICK_RECOVERY_SQL = r"""
WITH rejected AS (""" + TICK_QUARANTINE_SQL + r"""), unquoted AS (
    SELECT *, regexp_replace(regexp_replace(raw,
        '"(ask|bid|mid|askMarkup|bidMarkup)"(\s*:\s*)"(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?)"', '"\1"\2\3', 'g'),
        '"number"(\s*:\s*)"(-?(0|[1-9]\d*))"', '"number"\1\2', 'g') AS text
    FROM rejected
), repaired AS (
    SELECT 'ticks' AS topic, _partition AS "partition", _offset AS "offset", timezone('UTC', _timestamp) AS "timestamp",
        encode(regexp_replace(regexp_replace(text,
            '"(dateTime|receiveDateTime)"(\s*:\s*)"(\d{4}-\d\d-\d\d) (\d\d:\d\d:\d\d)', '"\1"\2"\3T\4', 'g'),
            '"(dateTime|receiveDateTime)"(\s*:\s*)"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)"', '"\1"\2"\3.000"', 'g')) AS value
    FROM unquoted
)
SELECT * FROM (""" + TICK_DECODE_ROWS_SQL.replace("FROM tick_messages", "FROM repaired") + ")"

CANDLE_ROW_SQL = (
    "grain, kafka_key, source, symbol, window_start_ts, window_end_ts, open, high, low, close, volume, "
    "_partition, _offset, _timestamp"
)

# Valid candle versions of the changelog topics.
CANDLE_DECODE_ROWS_SQL = CANDLE_DECODE_SQL + f"SELECT {CANDLE_ROW_SQL} FROM changelog"

# The newest version per candle: greatest emit time, then offset, then partition.
LATEST_CTE = CANDLE_DECODE_SQL + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY grain, source, symbol, window_start_ts
                                 ORDER BY _timestamp DESC, _offset DESC, _partition DESC) AS version_rank
    FROM changelog
), latest AS (SELECT * FROM ranked WHERE version_rank = 1)
"""

LATEST_CANDLES_SQL = LATEST_CTE + """
SELECT grain, window_start_ts, window_end_ts, source, symbol, open, high, low, close, volume FROM latest
"""

CANDLE_HISTORY_SQL = LATEST_CTE + """
, versions AS (
    SELECT *, struct_pack(e := window_end_ts, o := open, h := high, l := low, c := close, v := volume) AS state
    FROM ranked
    QUALIFY row_number() OVER (PARTITION BY grain, source, symbol, window_start_ts, _timestamp ORDER BY version_rank) = 1
), periods AS (
    SELECT * FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY grain, source, symbol, window_start_ts ORDER BY _timestamp)
)
SELECT grain, source, symbol, window_start_ts, _timestamp AS valid_from,
       lead(_timestamp) OVER (PARTITION BY grain, source, symbol, window_start_ts ORDER BY _timestamp) AS valid_to,
       window_end_ts, open, high, low, close, volume
FROM periods
"""

RANK_VERSIONS_SQL = LATEST_CTE + """
SELECT grain, source, symbol, window_start_ts, _partition, _offset, _timestamp, CAST(version_rank AS INTEGER) AS version_rank
FROM ranked
"""

STORED_SQL = """
WITH stored AS (
    SELECT timezone('UTC', window_start_ts) AS window_start_ts, timezone('UTC', window_end_ts) AS window_end_ts,
           source, symbol, open, high, low, close, volume, grain
    FROM stored_candles
)
"""

CANDLE_DIRECTION_SQL = STORED_SQL + """
SELECT grain, source, symbol, window_start_ts,
       CASE WHEN close >= open THEN 'up' WHEN close < open THEN 'down' END AS direction
FROM stored
"""

STORED_SERIES_SQL = STORED_SQL + """
SELECT window_start_ts AS time, open, high, low, close, volume FROM stored
WHERE grain = '1minute' AND source = 'LP_ORION' AND symbol = 'QRXUSD'
  AND window_start_ts BETWEEN TIMESTAMP '2026-01-26 00:00:00' AND TIMESTAMP '2026-02-01 23:59:00'
ORDER BY time
"""

LIVE_SERIES_SQL = LATEST_CTE + """
SELECT window_start_ts AS time, open, high, low, close, volume FROM latest
WHERE grain = '1minute' AND source = 'LP_ORION' AND symbol = 'QRXUSD'
  AND window_start_ts BETWEEN TIMESTAMP '2026-01-26 00:00:00' AND TIMESTAMP '2026-02-01 23:59:00'
ORDER BY time
"""

PREVIEW_TABLE_SQL = STORED_SQL + """
SELECT window_start_ts, window_end_ts, source, symbol, open, high, low, close, volume FROM stored
WHERE grain = '1hour' ORDER BY source, symbol, window_start_ts LIMIT 10
"""

# Per grain: least over series of the greatest stored window start, and one grain earlier.
GRAIN_LIST_SQL = """
grains(grain, step) AS (VALUES ('1minute', INTERVAL '1 minute'), ('10minute', INTERVAL '10 minutes'),
                               ('1hour', INTERVAL '1 hour'), ('1day', INTERVAL '1 day'))
"""

MARKS_CTE = """
, newest AS (SELECT grain, source, symbol, max(window_start_ts) AS newest FROM stored GROUP BY ALL)
, oldest AS (SELECT grain, min(newest) AS mark FROM newest GROUP BY grain)
, """ + GRAIN_LIST_SQL + """
, marks AS (
    SELECT g.grain, coalesce(o.mark, TIMESTAMP '1971-01-01') AS low_water_mark,
           coalesce(o.mark, TIMESTAMP '1971-01-01') - g.step AS cutoff, o.mark IS NULL AS empty
    FROM grains g LEFT JOIN oldest o USING (grain)
)
"""

LOW_WATER_MARK_SQL = STORED_SQL + MARKS_CTE + "SELECT grain, low_water_mark, cutoff FROM marks"

CHANGELOG_LOOKBACK_SQL = (
    CANDLE_DECODE_SQL.rstrip()
    + ", stored AS (SELECT timezone('UTC', window_start_ts) AS window_start_ts, source, symbol, grain "
    + "FROM stored_candles)"
    + MARKS_CTE
    + f"SELECT {CANDLE_ROW_SQL} FROM changelog JOIN marks USING (grain) WHERE window_start_ts >= cutoff"
)

MERGE_SQL = (
    CANDLE_DECODE_SQL.rstrip()
    + """, stored AS (
    SELECT timezone('UTC', window_start_ts) AS window_start_ts, timezone('UTC', window_end_ts) AS window_end_ts,
           source, symbol, open, high, low, close, volume, grain
    FROM stored_candles WHERE grain IN ('1minute', '10minute', '1hour', '1day'))"""
    + MARKS_CTE
    + """
, kept AS (
    SELECT c.* FROM changelog c JOIN marks m USING (grain) WHERE m.empty OR c.window_start_ts >= m.cutoff
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY grain, source, symbol, window_start_ts
                                 ORDER BY _timestamp DESC, _offset DESC, _partition DESC) AS rn
    FROM kept
), updates AS (
    SELECT window_start_ts, window_end_ts, source, symbol, open, high, low, close, volume, grain
    FROM ranked WHERE rn = 1
)
SELECT s.* FROM stored s ANTI JOIN updates u USING (grain, source, symbol, window_start_ts)
UNION ALL SELECT * FROM updates
"""
)

# Changelog merge: every grain's newest kept versions upserted into its stored table.
CANDLE_CHANGELOG_MERGE_SQL = MERGE_SQL

CANDLE_TABLE_FULL_REFRESH_SQL = LATEST_CTE + """
SELECT window_start_ts, window_end_ts, source, symbol, open, high, low, close, volume, grain FROM latest
WHERE grain IN ('1minute', '10minute', '1hour', '1day')
"""

CHANGELOG_VERSION_STATS_SQL = CANDLE_DECODE_SQL + """
, per_time AS (
    SELECT grain, source, symbol, window_start_ts, _timestamp, count(*) AS n,
           count(*) FILTER (WHERE _timestamp >= window_end_ts) AS late
    FROM changelog GROUP BY ALL
), per_candle AS (
    SELECT grain, source, symbol, window_start_ts, sum(n) AS versions, sum(late) AS late,
           sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS tied
    FROM per_time GROUP BY ALL
)
SELECT grain, CAST(window_start_ts AS DATE) AS window_date, count(*) AS candles,
       CAST(sum(versions) AS BIGINT) AS versions, CAST(max(versions) AS BIGINT) AS max_versions,
       CAST(sum(late) AS BIGINT) AS late_versions, CAST(sum(tied) AS BIGINT) AS tied_versions
FROM per_candle GROUP BY ALL
"""

CANDLE_INVARIANT_AUDIT_SQL = STORED_SQL + """
, steps AS (SELECT * FROM (VALUES ('1minute', 1), ('10minute', 10), ('1hour', 60), ('1day', 1440)) t(grain, minutes))
, flagged AS (
    SELECT s.grain, source, symbol, window_start_ts, concat_ws(',',
        CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price' END,
        CASE WHEN low > high THEN 'low_above_high' END,
        CASE WHEN open < low OR open > high THEN 'open_outside' END,
        CASE WHEN close < low OR close > high THEN 'close_outside' END,
        CASE WHEN volume < 1 THEN 'no_volume' END,
        CASE WHEN window_end_ts <> window_start_ts + to_minutes(minutes) THEN 'bad_end' END,
        CASE WHEN epoch_us(window_start_ts) % (CAST(minutes AS BIGINT) * 60000000) <> 0 THEN 'misaligned' END) AS violations
    FROM stored s JOIN steps USING (grain)
)
SELECT * FROM flagged WHERE violations <> ''
"""


def _candle_side_sql(grains: str) -> str:
    return f"""
    SELECT grain, source, symbol, window_start_ts, window_end_ts, open, high, low, close, volume
    FROM {grains}
    """


STORED_VS_LIVE_DIFF_SQL = LATEST_CTE + """
, st AS (
    SELECT timezone('UTC', window_start_ts) AS window_start_ts, timezone('UTC', window_end_ts) AS window_end_ts,
           source, symbol, open, high, low, close, volume, grain
    FROM stored_candles WHERE grain IN ('1minute', '10minute', '1hour', '1day')
), lv AS (SELECT * FROM latest WHERE grain IN ('1minute', '10minute', '1hour', '1day'))
SELECT coalesce(st.grain, lv.grain) AS grain, coalesce(st.source, lv.source) AS source,
       coalesce(st.symbol, lv.symbol) AS symbol, coalesce(st.window_start_ts, lv.window_start_ts) AS window_start_ts,
       CASE WHEN lv.grain IS NULL THEN 'stored_only' WHEN st.grain IS NULL THEN 'changelog_only' ELSE 'different' END
           AS status,
       st.close AS stored_close, lv.close AS live_close, st.volume AS stored_volume, lv.volume AS live_volume
FROM st FULL JOIN lv ON st.grain = lv.grain AND st.source = lv.source AND st.symbol = lv.symbol
                    AND st.window_start_ts = lv.window_start_ts
WHERE st.grain IS NULL OR lv.grain IS NULL
   OR st.window_end_ts IS DISTINCT FROM lv.window_end_ts OR st.open IS DISTINCT FROM lv.open
   OR st.high IS DISTINCT FROM lv.high OR st.low IS DISTINCT FROM lv.low
   OR st.close IS DISTINCT FROM lv.close OR st.volume IS DISTINCT FROM lv.volume
"""

STORED_VS_TICKS_DIFF_SQL = TICKS_CTE + """
, tk AS (
    SELECT '1minute' AS grain, * FROM (""" + candles_sql("1minute") + """)
    UNION ALL SELECT '10minute', * FROM (""" + candles_sql("10minute") + """)
    UNION ALL SELECT '1hour', * FROM (""" + candles_sql("1hour") + """)
    UNION ALL SELECT '1day', * FROM (""" + candles_sql("1day") + """)
), st AS (
    SELECT timezone('UTC', window_start_ts) AS window_start_ts, source, symbol, open, high, low, close, volume, grain
    FROM stored_candles WHERE grain IN ('1minute', '10minute', '1hour', '1day')
)
SELECT coalesce(st.grain, tk.grain) AS grain, coalesce(st.source, tk.source) AS source,
       coalesce(st.symbol, tk.symbol) AS symbol, coalesce(st.window_start_ts, tk.window_start_ts) AS window_start_ts,
       CASE WHEN tk.grain IS NULL THEN 'stored_only' WHEN st.grain IS NULL THEN 'ticks_only' ELSE 'different' END
           AS status,
       st.volume AS stored_volume, tk.volume AS tick_volume
FROM st FULL JOIN tk ON st.grain = tk.grain AND st.source = tk.source AND st.symbol = tk.symbol
                    AND st.window_start_ts = tk.window_start_ts
WHERE st.grain IS NULL OR tk.grain IS NULL
   OR st.open IS DISTINCT FROM tk.open OR st.high IS DISTINCT FROM tk.high OR st.low IS DISTINCT FROM tk.low
   OR st.close IS DISTINCT FROM tk.close OR st.volume IS DISTINCT FROM tk.volume
"""

LOADED_SQL = """
loaded AS (
    SELECT source, symbol, ask, bid, mid, ask_markup, bid_markup, is_tradable, number,
           timezone('UTC', date_time) AS date_time, timezone('UTC', receive_date_time) AS receive_date_time,
           timezone('UTC', _kafka_timestamp) AS _kafka_timestamp
    FROM loaded_ticks
), mark AS (SELECT coalesce(max(_kafka_timestamp), TIMESTAMP '1970-01-01') AS mark FROM loaded)
"""

HIGH_WATER_MARK_SQL = "WITH " + LOADED_SQL + "SELECT mark AS high_water_mark FROM mark"

TICKS_AFTER_MARK_SQL = TICKS_CTE + ", " + LOADED_SQL + f"""
SELECT {TICK_ROW_SQL} FROM ticks, mark WHERE _timestamp > mark
"""

TICK_TABLE_APPEND_SQL = TICKS_CTE + ", " + LOADED_SQL + f"""
SELECT * FROM loaded
UNION ALL SELECT {TICK_COLUMNS_SQL}, _timestamp FROM ticks, mark WHERE _timestamp > mark
"""

ARCHIVED_SQL = """
archived AS (
    SELECT source, symbol, ask, bid, mid, ask_markup, bid_markup, is_tradable, number,
           timezone('UTC', date_time) AS date_time, timezone('UTC', receive_date_time) AS receive_date_time,
           _kafka_partition, _kafka_offset
    FROM archived_ticks
), marks AS (SELECT _kafka_partition AS _partition, max(_kafka_offset) AS mark FROM archived GROUP BY 1)
"""

RAW_TICK_ARCHIVE_SQL = TICKS_CTE + ", " + ARCHIVED_SQL + f"""
SELECT * FROM archived
UNION ALL
SELECT {TICK_COLUMNS_SQL}, t._partition, t._offset FROM ticks t LEFT JOIN marks m USING (_partition)
WHERE m.mark IS NULL OR t._offset > m.mark
"""

CANDLES_FROM_ARCHIVE_SQL = "WITH " + ARCHIVED_SQL + """
, rows AS (SELECT DISTINCT * FROM archived)
SELECT time_bucket(INTERVAL '1 day', date_time, TIMESTAMP '1970-01-01') AS window_start_ts,
       time_bucket(INTERVAL '1 day', date_time, TIMESTAMP '1970-01-01') + INTERVAL '1 day' AS window_end_ts,
       source, symbol,
       first(mid ORDER BY date_time, _kafka_partition, _kafka_offset) FILTER (WHERE mid IS NOT NULL) AS open,
       max(mid) AS high, min(mid) AS low,
       last(mid ORDER BY date_time, _kafka_partition, _kafka_offset) FILTER (WHERE mid IS NOT NULL) AS close,
       count(*) AS volume
FROM rows GROUP BY ALL
"""

TICK_ARCHIVE_RECONCILE_SQL = TICKS_CTE + ", " + ARCHIVED_SQL + """
, apos AS (SELECT _kafka_partition AS p, _kafka_offset AS o, count(*) AS copies FROM archived GROUP BY ALL)
, vpos AS (SELECT DISTINCT _partition AS p, _offset AS o FROM ticks)
, amax AS (SELECT p, max(o) AS archived_max_offset FROM apos GROUP BY p)
, parts AS (SELECT DISTINCT "partition" AS p FROM tick_messages WHERE topic = 'ticks' UNION SELECT p FROM apos)
SELECT parts.p AS partition, amax.archived_max_offset,
    (SELECT count(*) FROM vpos v WHERE v.p = parts.p AND v.o <= amax.archived_max_offset
        AND NOT EXISTS (SELECT 1 FROM apos a WHERE a.p = v.p AND a.o = v.o)) AS missing,
    (SELECT count(*) FROM apos a WHERE a.p = parts.p
        AND NOT EXISTS (SELECT 1 FROM vpos v WHERE v.p = a.p AND v.o = a.o)) AS extra,
    CAST(coalesce((SELECT sum(copies - 1) FROM apos a WHERE a.p = parts.p), 0) AS BIGINT) AS repeated_rows
FROM parts LEFT JOIN amax USING (p)
"""

LOADED_TICK_LOSS_AUDIT_SQL = TICKS_CTE + ", " + LOADED_SQL + """
SELECT t._partition, t._offset, t._timestamp, t.source, t.symbol, t.date_time FROM ticks t, mark
WHERE t._timestamp <= mark.mark AND NOT EXISTS (
    SELECT 1 FROM loaded l
    WHERE l.source IS NOT DISTINCT FROM t.source AND l.symbol IS NOT DISTINCT FROM t.symbol
      AND l.mid IS NOT DISTINCT FROM t.mid AND l.number IS NOT DISTINCT FROM t.number
      AND l.date_time IS NOT DISTINCT FROM t.date_time AND l.receive_date_time IS NOT DISTINCT FROM t.receive_date_time
      AND l._kafka_timestamp IS NOT DISTINCT FROM t._timestamp)
"""

SPREAD_SUMMARY_SQL = TICKS_CTE + """
SELECT source, symbol, CAST(date_time AS DATE) AS event_date, count(*) AS ticks,
       count(*) FILTER (WHERE ask IS NOT NULL AND bid IS NOT NULL) AS quoted,
       avg(ask - bid) AS avg_spread, max(ask - bid) AS max_spread,
       avg((ask - bid) / mid * 10000) FILTER (WHERE mid > 0) AS avg_rel_spread_bps,
       count(*) FILTER (WHERE coalesce(ask_markup, 0) > 0 OR coalesce(bid_markup, 0) > 0) / count(*) AS markup_share
FROM ticks GROUP BY ALL
"""

SYMBOL_ACTIVITY_SQL = TICKS_CTE + """
SELECT symbol, CAST(date_time AS DATE) AS event_date, count(*) AS ticks, count(DISTINCT source) AS sources,
       min(date_time) AS first_tick, max(date_time) AS last_tick,
       count(*) FILTER (WHERE is_tradable = false) AS not_tradable
FROM ticks GROUP BY ALL
"""

DUPLICATE_TICKS_SQL = TICKS_CTE + """
SELECT raw AS value, count(*) AS copies, min(_timestamp) AS first_timestamp, max(_timestamp) AS last_timestamp,
       arg_min(_partition, (_timestamp, _partition, _offset)) AS first_partition,
       arg_min(_offset, (_timestamp, _partition, _offset)) AS first_offset
FROM ticks GROUP BY raw HAVING count(*) >= 2
"""

TICK_QUALITY_REPORT_SQL = TICK_DECODE_SQL + """
, rows AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS d, count(*) AS n FROM tick_messages
           WHERE topic = 'ticks' GROUP BY 1)
, ranked AS (
    SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY raw, reason IS NULL
                                                          ORDER BY _timestamp, _partition, _offset) END AS copy
    FROM classified
)
SELECT CAST(_timestamp AS DATE) AS arrival_date, count(*) AS messages,
       CAST(any_value(rows.n) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND mid IS NULL) AS null_mid,
       count(*) FILTER (WHERE reason IS NULL AND is_tradable = false) AS not_tradable,
       count(*) FILTER (WHERE reason IS NULL AND copy > 1) AS retried,
       count(*) FILTER (WHERE reason IS NULL AND _timestamp - date_time > INTERVAL '1 hour') AS late_1h
FROM ranked JOIN rows ON rows.d = CAST(_timestamp AS DATE) GROUP BY 1
"""

PARTITION_LAG_REPORT_SQL = TICKS_CTE + """
, pos AS (SELECT "partition" AS p, count(DISTINCT "offset") AS messages, min("offset") AS min_offset,
                 max("offset") AS max_offset
          FROM tick_messages WHERE topic = 'ticks' GROUP BY 1)
, lag AS (SELECT _partition AS p, count(*) AS valid,
                 max(CAST(floor((epoch_us(_timestamp) - epoch_us(date_time)) / 1000) AS BIGINT)) AS max_lag_ms,
                 avg(CAST(floor((epoch_us(_timestamp) - epoch_us(date_time)) / 1000) AS BIGINT)) AS avg_lag_ms,
                 count(*) FILTER (WHERE epoch_us(_timestamp) - epoch_us(date_time) > 86400000000) AS late_24h
          FROM ticks GROUP BY 1)
SELECT pos.p AS partition, messages, min_offset, max_offset, coalesce(valid, 0) AS valid, max_lag_ms, avg_lag_ms,
       coalesce(late_24h, 0) AS late_24h
FROM pos LEFT JOIN lag USING (p)
"""

LATE_TICK_REPORT_SQL = TICKS_CTE + """
SELECT source, symbol, count(*) AS ticks,
       count(*) FILTER (WHERE epoch_us(_timestamp) - epoch_us(date_time) > 60000000) AS late_1m,
       count(*) FILTER (WHERE epoch_us(_timestamp) - epoch_us(date_time) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(_timestamp) - epoch_us(date_time) > 86400000000) AS late_24h,
       max(CAST(floor((epoch_us(_timestamp) - epoch_us(date_time)) / 1000) AS BIGINT)) AS max_lag_ms
FROM ticks GROUP BY ALL
"""

SOURCE_DIVERGENCE_SQL = TICKS_CTE + ", c AS (" + candles_sql("1minute") + """)
SELECT symbol, window_start_ts, count(*) AS sources, min(close) AS min_close, max(close) AS max_close,
       (max(close) - min(close)) / ((max(close) + min(close)) / 2) * 10000 AS divergence_bps
FROM c WHERE close IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

SERIES_GAP_REPORT_SQL = TICKS_CTE + """
, hours AS (SELECT DISTINCT source, symbol, date_trunc('hour', date_time) AS h FROM ticks)
, steps AS (SELECT *, lead(h) OVER (PARTITION BY source, symbol ORDER BY h) AS nxt FROM hours)
SELECT source, symbol, h + INTERVAL '1 hour' AS gap_start, nxt AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(h)) / 3600000000 - 1 AS BIGINT) AS missing_hours
FROM steps WHERE nxt - h > INTERVAL '1 hour'
"""

CANDLES_EVENT_ORDER_SQL = TICKS_CTE + """
SELECT source, symbol, date_trunc('minute', date_time) AS date_time,
       first(mid ORDER BY date_time, _timestamp, _partition, _offset) AS open, max(mid) AS high, min(mid) AS low,
       last(mid ORDER BY date_time, _timestamp, _partition, _offset) AS close, count(*) AS volume,
       max(_timestamp) AS _kafka_timestamp
FROM ticks GROUP BY source, symbol, date_trunc('minute', date_time)
"""

TICKS_WITH_CANDLE_SQL = TICKS_CTE + ", c AS (" + CANDLES_EVENT_ORDER_SQL.split(TICKS_CTE)[1] + """)
SELECT t._partition, t._offset, t.source, t.symbol, t.date_time, t.mid, c.date_time AS window_start_ts,
       c.open, c.high, c.low, c.close, c.volume, c._kafka_timestamp
FROM ticks t JOIN c ON c.source = t.source AND c.symbol = t.symbol AND c.date_time = date_trunc('minute', t.date_time)
"""

HOPPING_CANDLES_SQL = TICKS_CTE + """
, copies AS (
    SELECT t.*, date_trunc('minute', t.date_time) - k * INTERVAL '1 minute' AS ws
    FROM ticks t, range(10) r(k)
)
SELECT ws AS window_start_ts, ws + INTERVAL '10 minutes' AS window_end_ts, source, symbol,
       first(mid ORDER BY _timestamp, _partition, _offset) FILTER (WHERE mid IS NOT NULL) AS open,
       max(mid) AS high, min(mid) AS low,
       last(mid ORDER BY _timestamp, _partition, _offset) FILTER (WHERE mid IS NOT NULL) AS close,
       count(*) AS volume
FROM copies GROUP BY ALL
"""

CONSOLIDATED_QUOTES_SQL = TICKS_CTE + """
, quotes AS (
    SELECT t._partition, t._offset, q.source,
           arg_max(struct_pack(bid := q.bid, ask := q.ask, tradable := q.is_tradable),
                   (q.date_time, q._timestamp, q._partition, q._offset)) AS quote
    FROM ticks t JOIN ticks q ON q.symbol = t.symbol
        AND q.date_time BETWEEN t.date_time - INTERVAL '1 minute' AND t.date_time
        AND (q.date_time, q._timestamp, q._partition, q._offset) <= (t.date_time, t._timestamp, t._partition, t._offset)
    GROUP BY ALL
), market AS (
    SELECT _partition, _offset, count(*) AS sources, max(quote.bid) AS best_bid, min(quote.ask) AS best_ask,
           arg_min(source, (-quote.bid, source)) FILTER (WHERE quote.bid IS NOT NULL) AS bid_source,
           arg_min(source, (quote.ask, source)) FILTER (WHERE quote.ask IS NOT NULL) AS ask_source
    FROM quotes WHERE quote.tradable GROUP BY ALL
)
SELECT t._partition, t._offset, t.symbol, t.date_time, coalesce(m.sources, 0) AS sources,
       best_bid, bid_source, best_ask, ask_source, best_bid > best_ask AS crossed
FROM ticks t LEFT JOIN market m USING (_partition, _offset)
"""

HOPPING_CANDLES_ALL_SIZES_SQL = TICKS_CTE + """
, sizes(size, minutes) AS (VALUES ('1minute', 1), ('10minute', 10), ('1hour', 60), ('1day', 1440))
, copies AS (
    SELECT size, minutes, t.*, date_trunc('minute', t.date_time) - k * INTERVAL '1 minute' AS ws
    FROM ticks t, sizes, range(1440) r(k) WHERE k < minutes
)
SELECT size, ws AS window_start_ts, ws + minutes * INTERVAL '1 minute' AS window_end_ts, source, symbol,
       arg_min(mid, (_timestamp, _partition, _offset)) FILTER (WHERE mid IS NOT NULL) AS open,
       max(mid) AS high, min(mid) AS low,
       arg_max(mid, (_timestamp, _partition, _offset)) FILTER (WHERE mid IS NOT NULL) AS close,
       count(*) AS volume
FROM copies GROUP BY size, minutes, ws, source, symbol
"""

CANDLES_ALL_GRAINS_SQL = TICKS_CTE + "\n UNION ALL ".join(
    f"SELECT '{g}' AS grain, * FROM ({candles_sql(g)})"
    for g in ["1minute", "5minute", "10minute", "15minute", "30minute", "1hour", "3hour", "4hour", "1day",
              "1week", "1month"]
)

LIVE_QUOTE_BOARD_SQL = TICKS_CTE + """
, placed AS (
    SELECT *, row_number() OVER (PARTITION BY source, symbol ORDER BY date_time, _timestamp, _partition, _offset) AS place,
           max(date_time) OVER (PARTITION BY source, symbol) AS last_tick
    FROM ticks
), board AS (
    SELECT source, symbol, last_tick, arg_max(struct_pack(bid, ask, mid), place) AS quote, count(*) AS ticks_24h,
           max(mid) AS high_24h, min(mid) AS low_24h, arg_min(mid, place) FILTER (WHERE mid IS NOT NULL) AS first,
           arg_max(mid, place) FILTER (WHERE mid IS NOT NULL) AS last
    FROM placed WHERE date_time > last_tick - INTERVAL '24 hours' GROUP BY ALL
)
SELECT source, symbol, last_tick, quote.bid AS bid, quote.ask AS ask, quote.mid AS mid, ticks_24h, high_24h, low_24h,
       CASE WHEN first <> 0 THEN (last - first) / first * 100 END AS change_pct
FROM board
"""

DERIVE_QUOTES_SQL = TICKS_CTE + """
, firsts AS (
    SELECT symbol, first(mid ORDER BY _timestamp, _partition, _offset) FILTER (WHERE mid IS NOT NULL) AS first_mid
    FROM ticks GROUP BY symbol
), spreads AS (
    SELECT symbol, CASE WHEN first_mid > 1000 THEN greatest(0.01, first_mid * 0.0002)
                        ELSE greatest(0.01, first_mid * 0.001) END AS spread
    FROM firsts
)
SELECT _partition, _offset, symbol, mid, spread,
       floor((mid + spread / 2) * 100000 + 0.5) / 100000 AS ask,
       floor((mid - spread / 2) * 100000 + 0.5) / 100000 AS bid
FROM ticks LEFT JOIN spreads USING (symbol)
"""

TICK_TABLE_WRITE_SQL = TICKS_CTE + f"""
SELECT {TICK_COLUMNS_SQL}, _timestamp AS _kafka_timestamp, CAST(date_time AS DATE) AS event_date FROM ticks
"""

RAW_TICK_TABLE_WRITE_SQL = TICKS_CTE + f"""
SELECT {TICK_COLUMNS_SQL}, _partition AS _kafka_partition, _offset AS _kafka_offset,
       CAST(date_time AS DATE) AS event_date FROM ticks
"""

MINUTE_BARS_SQL = """
bars AS (
    SELECT source, symbol, timezone('UTC', date_time) AS date_time, open, high, low, close, volume,
           timezone('UTC', _kafka_timestamp) AS _kafka_timestamp
    FROM minute_bars
)
"""

MINUTE_CANDLE_LOAD_SQL = TICKS_CTE + ", " + MINUTE_BARS_SQL + """
, mark AS (SELECT coalesce(max(_kafka_timestamp), TIMESTAMP '1970-01-01') AS mark FROM bars)
, touched AS (SELECT DISTINCT source, symbol, date_trunc('minute', date_time) AS m FROM ticks, mark
              WHERE _timestamp > mark)
, rebuilt AS (
    SELECT t.source, t.symbol, date_trunc('minute', t.date_time) AS date_time,
           first(mid ORDER BY t.date_time, _timestamp, _partition, _offset) AS open, max(mid) AS high,
           min(mid) AS low, last(mid ORDER BY t.date_time, _timestamp, _partition, _offset) AS close,
           count(*) AS volume, max(_timestamp) AS _kafka_timestamp
    FROM ticks t JOIN touched w ON w.source = t.source AND w.symbol = t.symbol
                               AND w.m = date_trunc('minute', t.date_time)
    GROUP BY ALL
)
SELECT b.* FROM bars b ANTI JOIN touched w ON w.source = b.source AND w.symbol = b.symbol AND w.m = b.date_time
UNION ALL SELECT * FROM rebuilt
"""

# Final results of the streaming jobs when the topic is read through.
LIVE_CANDLES_STREAM_SQL = TICKS_CTE + "\n UNION ALL ".join(
    f"SELECT '{g}' AS grain, * FROM ({candles_sql(g)})" for g in ["1minute", "10minute", "1hour", "1day"]
)

STREAM_FINAL_CANDLES_SQL = TICKS_CTE + ", c AS (" + "\n UNION ALL ".join(
    f"SELECT '{g}' AS grain, * FROM ({candles_sql(g)})" for g in ["1minute", "10minute", "1hour", "1day"]
) + """)
SELECT c.* FROM c WHERE window_end_ts <= (SELECT max(date_time) FROM ticks) - INTERVAL '24 hours'
"""

STREAM_CANDLES_1MONTH_SQL = CANDLES_1MONTH_SQL
STREAM_REPLAY_CANDLES_SQL = CANDLES_1HOUR_SQL

FOLLOW_CANDLES_STREAM_SQL = CANDLE_DECODE_SQL + f"""
SELECT {CANDLE_ROW_SQL}, strftime(window_start_ts, '%H:%M') AS start_label, strftime(window_end_ts, '%H:%M') AS end_label
FROM changelog
"""

CANDLE_TABLE_REFRESH_STREAM_SQL = LATEST_CTE + """
, st AS (
    SELECT timezone('UTC', window_start_ts) AS window_start_ts, timezone('UTC', window_end_ts) AS window_end_ts,
           source, symbol, open, high, low, close, volume, grain
    FROM stored_candles WHERE grain IN ('1minute', '10minute', '1hour', '1day')
), lv AS (
    SELECT window_start_ts, window_end_ts, source, symbol, open, high, low, close, volume, grain
    FROM latest WHERE grain IN ('1minute', '10minute', '1hour', '1day')
)
SELECT * FROM st ANTI JOIN lv USING (grain, source, symbol, window_start_ts)
UNION ALL SELECT * FROM lv
"""

RAW_TICK_ARCHIVE_STREAM_SQL = RAW_TICK_ARCHIVE_SQL

# Minute table audit: compacted partial candles against event-ordered candles of the
# ticks that arrived by the table's newest arrival time.
MINUTE_BARS_VS_TICKS_DIFF_SQL = TICKS_CTE + ", " + MINUTE_BARS_SQL + """
, mark AS (SELECT max(_kafka_timestamp) AS mark FROM bars)
, partials AS (SELECT DISTINCT * FROM bars)
, compacted AS (
    SELECT source, symbol, date_time, arg_min(open, _kafka_timestamp) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, _kafka_timestamp) AS close, sum(volume) AS volume, count(*) AS partials
    FROM partials GROUP BY ALL
)
, rebuilt AS (
    SELECT source, symbol, date_trunc('minute', date_time) AS date_time,
           first(mid ORDER BY date_time, _timestamp, _partition, _offset) AS open, max(mid) AS high,
           min(mid) AS low, last(mid ORDER BY date_time, _timestamp, _partition, _offset) AS close,
           count(*) AS volume
    FROM ticks, mark WHERE _timestamp <= mark.mark
    GROUP BY source, symbol, date_trunc('minute', date_time)
)
SELECT coalesce(b.source, t.source) AS source, coalesce(b.symbol, t.symbol) AS symbol,
       coalesce(b.date_time, t.date_time) AS date_time,
       CASE WHEN t.source IS NULL THEN 'bars_only' WHEN b.source IS NULL THEN 'ticks_only' ELSE 'different' END
           AS status,
       CAST(b.volume AS BIGINT) AS bar_volume, t.volume AS tick_volume, coalesce(b.partials, 0) AS partials
FROM compacted b FULL JOIN rebuilt t ON b.source = t.source AND b.symbol = t.symbol AND b.date_time = t.date_time
WHERE b.source IS NULL OR t.source IS NULL OR b.open IS DISTINCT FROM t.open OR b.high IS DISTINCT FROM t.high
   OR b.low IS DISTINCT FROM t.low OR b.close IS DISTINCT FROM t.close OR b.volume IS DISTINCT FROM t.volume
"""

# Every grain's candles from the raw archive: event time, then topic position.
CANDLES_ALL_GRAINS_FROM_ARCHIVE_SQL = "WITH " + ARCHIVED_SQL + """
, rows AS (SELECT DISTINCT source, symbol, mid, date_time, _kafka_partition, _kafka_offset FROM archived)
""" + "\n UNION ALL ".join(
    f"""SELECT '{g}' AS grain, {window_start_sql(g)} AS window_start_ts,
       {window_end_sql(g, window_start_sql(g))} AS window_end_ts, source, symbol,
       first(mid ORDER BY date_time, _kafka_partition, _kafka_offset) FILTER (WHERE mid IS NOT NULL) AS open,
       max(mid) AS high, min(mid) AS low,
       last(mid ORDER BY date_time, _kafka_partition, _kafka_offset) FILTER (WHERE mid IS NOT NULL) AS close,
       count(*) AS volume
    FROM rows GROUP BY ALL"""
    for g in ["1minute", "5minute", "10minute", "15minute", "30minute", "1hour", "3hour", "4hour", "1day",
              "1week", "1month"]
)

# Per series and day: minutes and hours with at least one tick.
SERIES_COVERAGE_REPORT_SQL = TICKS_CTE + """
SELECT source, symbol, CAST(date_time AS DATE) AS event_date,
       count(DISTINCT date_trunc('minute', date_time)) AS minutes_with_ticks,
       count(DISTINCT date_trunc('hour', date_time)) AS hours_with_ticks,
       count(DISTINCT date_trunc('minute', date_time)) / 1440.0 AS minute_coverage,
       count(DISTINCT date_trunc('hour', date_time)) / 24.0 AS hour_coverage,
       min(date_time) AS first_tick, max(date_time) AS last_tick
FROM ticks GROUP BY ALL
"""

# The dashboard series on an evenly spaced minute grid, last close carried forward.
FILLED_SERIES_SQL = STORED_SQL + """
, s AS (SELECT * FROM stored WHERE grain = '1minute' AND source = 'LP_ORION' AND symbol = 'QRXUSD')
, seed AS (SELECT arg_max(close, window_start_ts) AS close FROM s
           WHERE window_start_ts < TIMESTAMP '2026-01-26 00:00:00')
, grid AS (SELECT unnest(generate_series(TIMESTAMP '2026-01-26 00:00:00', TIMESTAMP '2026-02-01 23:59:00',
                                          INTERVAL '1 minute')) AS time)
, joined AS (
    SELECT g.time, s.open, s.high, s.low, s.close, s.volume FROM grid g LEFT JOIN s ON s.window_start_ts = g.time
    UNION ALL SELECT NULL, NULL, NULL, NULL, close, NULL FROM seed
)
, carried AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (ORDER BY time ASC NULLS FIRST
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
    FROM joined
)
SELECT time,
       CASE WHEN volume IS NULL THEN c ELSE open END AS open,
       CASE WHEN volume IS NULL THEN c ELSE high END AS high,
       CASE WHEN volume IS NULL THEN c ELSE low END AS low,
       CASE WHEN volume IS NULL THEN c ELSE close END AS close,
       coalesce(volume, 0) AS volume, volume IS NULL AS filled
FROM carried WHERE time IS NOT NULL ORDER BY time
"""

STORED_CANDLE_REPAIR_SQL = TICKS_CTE + """
, tk AS (
    SELECT '1minute' AS grain, * FROM (""" + candles_sql("1minute") + """)
    UNION ALL SELECT '10minute', * FROM (""" + candles_sql("10minute") + """)
    UNION ALL SELECT '1hour', * FROM (""" + candles_sql("1hour") + """)
    UNION ALL SELECT '1day', * FROM (""" + candles_sql("1day") + """)
), st AS (
    SELECT * REPLACE (timezone('UTC', window_start_ts) AS window_start_ts, timezone('UTC', window_end_ts) AS window_end_ts)
    FROM stored_candles
)
SELECT window_start_ts, window_end_ts, source, symbol, open, high, low, close, volume, grain FROM st
WHERE NOT EXISTS (FROM tk WHERE tk.grain = st.grain AND tk.source = st.source AND tk.symbol = st.symbol
                  AND tk.window_start_ts = st.window_start_ts AND tk.volume >= st.volume)
UNION ALL
SELECT window_start_ts, window_end_ts, source, symbol, open, high, low, close, volume, grain FROM tk
WHERE NOT EXISTS (FROM st WHERE tk.grain = st.grain AND tk.source = st.source AND tk.symbol = st.symbol
                  AND tk.window_start_ts = st.window_start_ts AND tk.volume < st.volume)
"""

TICK_TABLE_REPAIR_SQL = TICKS_CTE + ", " + LOADED_SQL + f"""
, arrived AS (
    SELECT {TICK_COLUMNS_SQL}, _timestamp AS _kafka_timestamp FROM ticks
    WHERE _timestamp <= (SELECT max(_kafka_timestamp) FROM loaded)
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY {TICK_COLUMNS_SQL}, _kafka_timestamp) AS n FROM loaded
)
SELECT * FROM arrived
UNION ALL
SELECT * EXCLUDE (n) FROM (SELECT * FROM counted EXCEPT SELECT a.*, c.n FROM (SELECT DISTINCT * FROM arrived) a, (SELECT DISTINCT n FROM counted) c)
"""

SYMBOL_CORRELATIONS_SQL = TICKS_CTE + """
, ranked AS (
    SELECT symbol, date_trunc('hour', date_time) AS h, mid, row_number() OVER (
        PARTITION BY symbol, date_trunc('hour', date_time)
        ORDER BY date_time DESC, _timestamp DESC, _partition DESC, _offset DESC) AS n
    FROM ticks WHERE mid > 0
), returns AS (
    SELECT a.symbol, a.h, ln(a.mid / b.mid) AS r
    FROM ranked a JOIN ranked b ON a.symbol = b.symbol AND a.h = b.h + INTERVAL 1 HOUR WHERE a.n = 1 AND b.n = 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN max(a.r) > min(a.r) AND max(b.r) > min(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.h = b.h AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 2
"""
