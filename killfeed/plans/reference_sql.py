"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the tables as views under their own names. Tests run
them in DuckDB and compare with the Spark jobs. They are written plainly
(ordered windows over whole players, gaps-and-islands for streaks), which is
fine for checking and independent of how the Spark jobs are planned.
"""

from __future__ import annotations

# Stored events: one row per event key of the stored event table.
STORED_EVENTS = """
stored AS (
  SELECT msg_id, line_no, minute, killer_clan, killer, victim_clan, victim, processed_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY msg_id, killer, victim, minute
      ORDER BY line_no ASC NULLS LAST, killer_clan, victim_clan, processed_at ASC NULLS LAST) AS rn
    FROM kill_events) WHERE rn = 1)
"""

PARTICIPATIONS = """
parts AS (
  SELECT msg_id, line_no, killer, victim, minute, 0 AS side, killer AS nick, killer_clan AS clan FROM stored
  UNION ALL
  SELECT msg_id, line_no, killer, victim, minute, 1 AS side, victim AS nick, victim_clan AS clan FROM stored)
"""

# Player stats by gaps-and-islands over each nick's ordered participations.
PLAYER_STATS_BODY = """
ordered AS (
  SELECT *, row_number() OVER (
    PARTITION BY nick ORDER BY msg_id, line_no NULLS FIRST, killer, victim, minute, side) AS n
  FROM parts),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY nick, side ORDER BY n) AS grp FROM ordered),
islands AS (
  SELECT nick, side, grp, count(*) AS len, max(n) AS last_n FROM runs GROUP BY nick, side, grp),
per AS (
  SELECT nick, arg_max(clan, n) AS clan, count(*) FILTER (WHERE side = 0) AS kills,
         count(*) FILTER (WHERE side = 1) AS deaths, max(n) AS last_n
  FROM ordered GROUP BY nick),
best AS (
  SELECT nick, max(len) FILTER (WHERE side = 0) AS ks, max(len) FILTER (WHERE side = 1) AS ds
  FROM islands GROUP BY nick),
cur AS (
  SELECT i.nick, i.side, i.len FROM islands i JOIN per p ON i.nick = p.nick AND i.last_n = p.last_n),
stats AS (
  SELECT p.nick, p.clan, CAST(p.kills AS BIGINT) AS kills, CAST(p.deaths AS BIGINT) AS deaths,
    CAST(CAST((200 * p.kills + greatest(p.deaths, 1)) // (2 * greatest(p.deaths, 1)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(18,2)) AS kd,
    CAST(coalesce(b.ks, 0) AS BIGINT) AS kill_streak, CAST(coalesce(b.ds, 0) AS BIGINT) AS death_streak,
    CAST(CASE WHEN c.side = 0 THEN c.len ELSE 0 END AS BIGINT) AS cur_kill_streak,
    CAST(CASE WHEN c.side = 1 THEN c.len ELSE 0 END AS BIGINT) AS cur_death_streak
  FROM per p JOIN best b ON p.nick = b.nick JOIN cur c ON p.nick = c.nick)
"""

PLAYER_STATS = "WITH " + STORED_EVENTS + "," + PARTICIPATIONS + "," + PLAYER_STATS_BODY + """
SELECT nick, clan, kills, deaths, kd, kill_streak, death_streak, cur_kill_streak, cur_death_streak FROM stats
"""


_W = "WITH " + STORED_EVENTS
_WP = _W + "," + PARTICIPATIONS
_WS = _WP + "," + PLAYER_STATS_BODY
_MS = "((msg_id >> 22) + 1420070400000)"
# 2026-04-01T00:00:00Z, the reporting instant the session jobs default to.
_NOW_MS = 1775001600000

# Python's white space, written out for RE2, plus Unicode decimal digits.
_WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_LENIENT_RE2 = (
    r"(?s):crossed_swords:W+(?:`(\p{Nd}{2}:\p{Nd}{2})`W+)?(?:<[^>]+>W+)*`\[(.+?)\]`\*\*(.+?)\*\*"
    r"W+matouW+(?:<[^>]+>W+)*`\[(.+?)\]`\*\*(.+?)\*\*"
).replace("W", _WS_CLASS)
_STRICT_RE2 = (
    r"(?s):crossed_swords:W+`(\p{Nd}{2}:\p{Nd}{2})`W+<[^>]+>W+`\[(.+?)\]`\*\*(.+?)\*\*"
    r"W+matouW+<[^>]+>W+`\[(.+?)\]`\*\*(.+?)\*\*"
).replace("W", _WS_CLASS)

DECODED = r"""
decoded AS (
  SELECT topic_partition, record_offset, published_at,
    CASE WHEN json_type(value, '$.id') IS NULL OR json_type(value, '$.id') = 'NULL'
              OR (json_type(value, '$.id') = 'VARCHAR' AND value->>'$.id' = '') THEN 0
         WHEN json_type(value, '$.id') = 'VARCHAR' THEN TRY_CAST(value->>'$.id' AS BIGINT)
         ELSE TRY_CAST(value->>'$.id' AS BIGINT) END AS msg_id,
    coalesce(value->>'$.content', '') AS content
  FROM feed_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND (json_type(value, '$.id') IS NULL OR json_type(value, '$.id') = 'NULL'
         OR (json_type(value, '$.id') = 'VARCHAR' AND (value->>'$.id' = ''
             OR (regexp_full_match(value->>'$.id', '[0-9]{1,19}') AND TRY_CAST(value->>'$.id' AS BIGINT) IS NOT NULL)))
         OR (json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value->>'$.id' AS BIGINT) IS NOT NULL))
    AND (json_type(value, '$.content') IS NULL OR json_type(value, '$.content') IN ('NULL', 'VARCHAR')))
"""

LINES = r"""
lines AS (
  SELECT topic_partition, record_offset, msg_id, CAST(i - 1 AS INTEGER) AS line_no, l[i] AS line
  FROM (SELECT *, string_split_regex(content, '[\r\n]+') AS l FROM decoded),
       LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i))
"""


def _parsed(pattern: str, fill: bool) -> str:
    minute = (
        "CASE WHEN regexp_extract(line, '{p}', 1) <> '' THEN regexp_extract(line, '{p}', 1) "
        "ELSE strftime(make_timestamp((((msg_id >> 22) + 1420070400000) % 86400000) * 1000), '%H:%M') END"
        if fill else "regexp_extract(line, '{p}', 1)"
    ).format(p=pattern)
    return f"""
parsed AS (
  SELECT topic_partition, record_offset, msg_id, line_no, {minute} AS minute,
    regexp_extract(line, '{pattern}', 2) AS killer_clan, regexp_extract(line, '{pattern}', 3) AS killer,
    regexp_extract(line, '{pattern}', 4) AS victim_clan, regexp_extract(line, '{pattern}', 5) AS victim
  FROM lines WHERE regexp_matches(line, '{pattern}'))
"""


PARSED = _parsed(_LENIENT_RE2, True)
FEED_EVENTS = """
feed AS (
  SELECT msg_id, line_no, minute, killer_clan, killer, victim_clan, victim FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id, killer, victim, minute
                                 ORDER BY line_no, topic_partition, record_offset) AS rn FROM parsed)
  WHERE rn = 1)
"""
_WF = "WITH " + DECODED + "," + LINES + "," + PARSED

PLAYER_STATS_SQL = (PLAYER_STATS)

COMPACT_KILL_EVENTS_SQL = (_W + "SELECT * FROM stored")

PARTICIPATIONS_SQL = (_WP + """
        SELECT msg_id, killer, victim, minute, CASE WHEN side = 0 THEN 'kill' ELSE 'death' END AS side, nick, clan
        FROM parts""")

PLAYER_TOTALS_SQL = (_WP + """
        SELECT nick, CAST(count(*) FILTER (WHERE side = 0) AS BIGINT) AS kills,
               CAST(count(*) FILTER (WHERE side = 1) AS BIGINT) AS deaths FROM parts GROUP BY nick""")

PLAYER_KD_SQL = (_WS + "SELECT nick, kd FROM stats")

PLAYER_CLAN_SQL = (_WS + "SELECT nick, clan FROM stats")

CURRENT_STREAKS_SQL = (_WS + "SELECT nick, cur_kill_streak, cur_death_streak FROM stats")

BEST_STREAKS_SQL = (_WS + "SELECT nick, kill_streak, death_streak FROM stats")

STREAK_TIERS_SQL = ("""
        SELECT nick, kill_streak, CASE WHEN kill_streak >= 10 THEN 'red' WHEN kill_streak >= 5 THEN 'orange'
               WHEN kill_streak >= 3 THEN 'yellow' ELSE 'none' END AS tier FROM stats_snapshot""")

PLAYER_RANK_SQL = ("""
        SELECT nick, kills, deaths, kd, CAST(rank() OVER (ORDER BY kills DESC) AS BIGINT) AS rank,
               CAST(row_number() OVER (ORDER BY kills DESC, nick) AS BIGINT) AS position FROM stats_snapshot""")

CLAN_LIST_SQL = ("""
        SELECT clan, CAST(row_number() OVER (ORDER BY clan) AS BIGINT) AS position
        FROM (SELECT DISTINCT clan FROM stats_snapshot)""")

CLAN_STANDINGS_SQL = ("""
        SELECT clan, kills, deaths, members,
          CASE WHEN deaths = 0 THEN NULL ELSE
            CAST(CAST((200 * kills + deaths) // (2 * deaths) AS DECIMAL(22,0)) * 0.01 AS DECIMAL(20,2)) END AS kd,
          CASE WHEN deaths = 0 THEN '∞' ELSE
            CAST(CAST(CAST((200 * kills + deaths) // (2 * deaths) AS DECIMAL(22,0)) * 0.01 AS DECIMAL(20,2)) AS VARCHAR)
          END AS kd_label,
          CAST(row_number() OVER (ORDER BY kills DESC, clan) AS BIGINT) AS position
        FROM (SELECT clan, CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths,
                     CAST(count(*) AS BIGINT) AS members FROM stats_snapshot GROUP BY clan)""")

CLAN_SCORECARD_SQL = ("""
        SELECT 'Lobos' AS clan, CAST(count(*) AS BIGINT) AS members, CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills,
               CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths FROM stats_snapshot WHERE clan = 'Lobos'""")

CLAN_MATCHUP_SQL = ("""
        SELECT 'Lobos' AS left_clan, 'Red' AS right_clan,
          CAST(count(*) FILTER (WHERE clan = 'Lobos') AS BIGINT) AS left_members,
          CAST(coalesce(sum(kills) FILTER (WHERE clan = 'Lobos'), 0) AS BIGINT) AS left_kills,
          CAST(coalesce(sum(deaths) FILTER (WHERE clan = 'Lobos'), 0) AS BIGINT) AS left_deaths,
          CAST(count(*) FILTER (WHERE clan = 'Red') AS BIGINT) AS right_members,
          CAST(coalesce(sum(kills) FILTER (WHERE clan = 'Red'), 0) AS BIGINT) AS right_kills,
          CAST(coalesce(sum(deaths) FILTER (WHERE clan = 'Red'), 0) AS BIGINT) AS right_deaths
        FROM stats_snapshot""")

CLAN_RANKING_SQL = ("""
        SELECT nick, kills, kill_streak, deaths, death_streak, kd,
               CAST(row_number() OVER (ORDER BY kills DESC, nick) AS BIGINT) AS position
        FROM stats_snapshot WHERE clan = 'Clã X'""")

KILLS_PER_MINUTE_SQL = (_W + """
        SELECT minute, kills, CAST(row_number() OVER (ORDER BY minute) AS BIGINT) AS position
        FROM (SELECT minute, CAST(count(*) AS BIGINT) AS kills FROM stored GROUP BY minute)""")

MINUTE_INTENSITY_SQL = (_W + """
        SELECT minute, kills, CAST(floor(CAST(kills AS DOUBLE) / max(kills) OVER () * 100.0) AS BIGINT) AS pct_of_peak
        FROM (SELECT minute, CAST(count(*) AS BIGINT) AS kills FROM stored GROUP BY minute)""")

RECENT_KILLS_SQL = (_W + """
        SELECT CAST(row_number() OVER (ORDER BY msg_id DESC, line_no DESC NULLS LAST, killer, victim, minute) AS BIGINT)
               AS position, msg_id, line_no, minute, killer_clan, killer, victim_clan, victim
        FROM stored ORDER BY msg_id DESC, line_no DESC NULLS LAST, killer, victim, minute LIMIT 30""")

KILLS_PER_HOUR_SQL = (_W + f"""
        SELECT make_timestamp((({_MS}) // 3600000) * 3600000 * 1000) AS window_start, CAST(count(*) AS BIGINT) AS kills,
               CAST(count(DISTINCT killer) AS BIGINT) AS killers, CAST(count(DISTINCT victim) AS BIGINT) AS victims
        FROM stored WHERE msg_id <> 0 GROUP BY 1""")

DAILY_PLAYER_ACTIVITY_SQL = (_WP + f"""
        SELECT CAST(make_timestamp({_MS} * 1000) AS DATE) AS day, nick,
               CAST(count(*) FILTER (WHERE side = 0) AS BIGINT) AS kills,
               CAST(count(*) FILTER (WHERE side = 1) AS BIGINT) AS deaths
        FROM parts WHERE msg_id <> 0 GROUP BY 1, 2""")

CLAN_VS_CLAN_SQL = (_W + """
        SELECT killer_clan, victim_clan, CAST(count(*) AS BIGINT) AS kills,
               CAST(count(*) FILTER (WHERE killer = victim) AS BIGINT) AS self_kills
        FROM stored GROUP BY 1, 2""")

SELF_KILLS_SQL = (_W + """
        SELECT killer AS nick, CAST(count(*) AS BIGINT) AS self_kills FROM stored WHERE killer = victim GROUP BY 1""")

HEAD_TO_HEAD_SQL = (_W + """
        SELECT a, b, a_kills_b, b_kills_a, a_kills_b + b_kills_a AS total,
               CASE WHEN a_kills_b > b_kills_a THEN a WHEN b_kills_a > a_kills_b THEN b END AS leader
        FROM (SELECT least(killer, victim) AS a, greatest(killer, victim) AS b,
                     CAST(count(*) FILTER (WHERE killer = least(killer, victim)) AS BIGINT) AS a_kills_b,
                     CAST(count(*) FILTER (WHERE killer = greatest(killer, victim)) AS BIGINT) AS b_kills_a
              FROM stored WHERE killer <> victim GROUP BY 1, 2)""")

REVENGE_KILLS_SQL = (_W + f""",
        f AS (SELECT killer, victim, {_MS} AS t, row_number() OVER () AS n FROM stored WHERE killer <> victim AND msg_id <> 0),
        d AS (SELECT f.n, any_value(f.victim) AS nick, min(r.t) - any_value(f.t) AS wait FROM f LEFT JOIN f r
              ON r.killer = f.victim AND r.victim = f.killer AND r.t > f.t AND r.t <= f.t + 600000 GROUP BY f.n)
        SELECT nick, count(*) AS deaths, count(wait) AS avenged, min(wait) AS fastest_ms FROM d GROUP BY nick""")

NEMESIS_SQL = (_W + """,
        ns AS (SELECT * FROM stored WHERE killer <> victim),
        c AS (SELECT killer, victim, count(*) AS n FROM ns GROUP BY 1, 2),
        nem AS (SELECT victim AS nick, killer AS nemesis, n FROM (
                  SELECT *, row_number() OVER (PARTITION BY victim ORDER BY n DESC, killer) AS r FROM c) WHERE r = 1),
        pr AS (SELECT killer AS nick, victim AS prey, n FROM (
                  SELECT *, row_number() OVER (PARTITION BY killer ORDER BY n DESC, victim) AS r FROM c) WHERE r = 1),
        nicks AS (SELECT killer AS nick FROM ns UNION SELECT victim FROM ns)
        SELECT k.nick, nem.nemesis, CAST(coalesce(nem.n, 0) AS BIGINT) AS nemesis_kills,
               pr.prey, CAST(coalesce(pr.n, 0) AS BIGINT) AS prey_kills
        FROM nicks k LEFT JOIN nem ON k.nick = nem.nick LEFT JOIN pr ON k.nick = pr.nick""")

CLOCK_OFFSETS_SQL = (_W + f""",
        t AS (SELECT CAST(substr(minute, 1, 2) AS INTEGER) * 60 + CAST(substr(minute, 4, 2) AS INTEGER) AS w,
                     ({_MS} % 86400000) // 60000 AS u
              FROM stored WHERE msg_id <> 0 AND regexp_full_match(minute, '([01][0-9]|2[0-3]):[0-5][0-9]')),
        o AS (SELECT (((w - u) % 1440) + 1440) % 1440 AS off FROM t)
        SELECT CAST(CASE WHEN off >= 720 THEN off - 1440 ELSE off END AS INTEGER) AS offset_minutes,
               CAST(count(*) AS BIGINT) AS events FROM o GROUP BY 1""")

VALIDATE_KILL_EVENTS_SQL = (f"""
        WITH n AS (SELECT count(*) AS rows FROM kill_events),
        r AS (
          SELECT 'rows' AS rule, (SELECT rows FROM n) AS rows
          UNION ALL SELECT 'exact_duplicates', (SELECT rows FROM n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kill_events))
          UNION ALL SELECT 'repeated_keys', (SELECT rows FROM n)
                    - (SELECT count(*) FROM (SELECT DISTINCT msg_id, killer, victim, minute FROM kill_events))
          UNION ALL SELECT 'zero_msg_id', (SELECT count(*) FROM kill_events WHERE msg_id = 0)
          UNION ALL SELECT 'bad_minute', (SELECT count(*) FROM kill_events
                    WHERE NOT regexp_full_match(minute, '([01][0-9]|2[0-3]):[0-5][0-9]'))
          UNION ALL SELECT 'null_line_no', (SELECT count(*) FROM kill_events WHERE line_no IS NULL)
          UNION ALL SELECT 'null_processed_at', (SELECT count(*) FROM kill_events WHERE processed_at IS NULL)
          UNION ALL SELECT 'self_kills', (SELECT count(*) FROM kill_events WHERE killer = victim)
          UNION ALL SELECT 'late', (SELECT count(*) FROM kill_events
                    WHERE msg_id <> 0 AND epoch_us(processed_at) > ({_MS} + 86400000) * 1000))
        SELECT rule, CAST(rows AS BIGINT) AS rows FROM r""")

VALIDATE_STATS_SNAPSHOT_SQL = ("""
        WITH s AS (SELECT *, greatest(deaths, 1) AS d FROM stats_snapshot),
        r AS (
          SELECT nick, 'kd' AS rule FROM s
            WHERE kd <> CAST(CAST((200 * kills + d) // (2 * d) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
          UNION ALL SELECT nick, 'negative' FROM s WHERE least(kills, deaths, kill_streak, death_streak,
                                                                cur_kill_streak, cur_death_streak) < 0
          UNION ALL SELECT nick, 'best_bounds' FROM s WHERE kill_streak > kills OR death_streak > deaths
          UNION ALL SELECT nick, 'current_bounds' FROM s
                    WHERE cur_kill_streak > kill_streak OR cur_death_streak > death_streak
          UNION ALL SELECT nick, 'both_current' FROM s WHERE cur_kill_streak > 0 AND cur_death_streak > 0
          UNION ALL SELECT nick, 'best_floor' FROM s
                    WHERE kill_streak < (kills + deaths) // (deaths + 1) OR death_streak < (deaths + kills) // (kills + 1))
        SELECT nick, rule FROM r""")

SESSION_TOTALS_SQL = (_W + """
        SELECT (SELECT CAST(count(*) AS BIGINT) FROM stats_snapshot) AS players,
               (SELECT CAST(count(*) AS BIGINT) FROM stored) AS events,
               (SELECT CAST(count(DISTINCT clan) AS BIGINT) FROM stats_snapshot) AS clans""")

SESSION_STATUS_SQL = ("""
        SELECT CASE WHEN stop_id <> 0 AND last_msg_id >= stop_id - 1 THEN 'STOPPED' ELSE 'LIVE' END AS status,
               CASE WHEN stop_id = 0 THEN '∞ (live)' ELSE CAST(stop_id AS VARCHAR) END AS stop_label,
               last_msg_id AS cursor FROM session_state""")

SNOWFLAKE_TIME_SQL = (f"""
        SELECT msg_id, make_timestamp({_MS} * 1000) AS created_at,
               strftime(make_timestamp({_MS} * 1000), '%H:%M') AS created_minute
        FROM (SELECT DISTINCT msg_id FROM kill_events)""")

LOG_SEVERITY_SQL = ("""
        SELECT logged_at, service, line,
          CASE WHEN regexp_matches(lower(line), 'error|exception|traceback|errno|failed|critical') THEN 'err'
               WHEN regexp_matches(lower(line), 'warn|aviso|retry') THEN 'warn'
               WHEN regexp_matches(lower(line), 'kill|enviado|upsert|batch|commit|published|processado') THEN 'ok'
               ELSE 'plain' END AS severity
        FROM service_logs""")

MESSAGE_RANGE_SQL = ("""
        WITH s AS (SELECT last_msg_id AS after, stop_id AS stop FROM session_state),
        m AS (SELECT TRY_CAST(id AS BIGINT) AS msg_id, id FROM chat_messages
              WHERE regexp_full_match(id, '[0-9]{1,19}') AND TRY_CAST(id AS BIGINT) IS NOT NULL),
        f AS (SELECT coalesce(bool_or(s.stop <> 0 AND m.msg_id > s.after AND m.msg_id >= s.stop), false) AS reached
              FROM m, s)
        SELECT m.msg_id, m.id, f.reached AS reached_stop FROM m, s, f
        WHERE m.msg_id > s.after AND (s.stop = 0 OR m.msg_id < s.stop)""")

FLATTEN_EMBEDS_SQL = (r"""
        SELECT id, array_to_string(list_concat(
            CASE WHEN content IS NOT NULL AND content <> '' THEN [content] ELSE CAST([] AS VARCHAR[]) END,
            coalesce(flatten(list_transform(list_filter(embeds, lambda e: e IS NOT NULL), lambda e: list_concat(
                list_filter([e.title, e.description], lambda x: x IS NOT NULL AND x <> ''),
                list_transform(list_filter(coalesce(e.fields, []), lambda f: f IS NOT NULL),
                               lambda f: coalesce(f.name, '') || ' ' || coalesce(f.value, ''))))),
                     CAST([] AS VARCHAR[]))), chr(10)) AS content
        FROM chat_messages""")

DECODE_MESSAGES_SQL = ("WITH " + DECODED + "SELECT topic_partition, record_offset, msg_id, content FROM decoded")

SPLIT_LINES_SQL = ("WITH " + DECODED + "," + LINES + "SELECT * FROM lines")

PARSE_KILLS_SQL = (_WF + "SELECT * FROM parsed")

PARSE_KILLS_STRICT_SQL = ("WITH " + DECODED + "," + LINES + "," + _parsed(_STRICT_RE2, False) + "SELECT * FROM parsed")

DEDUP_KILLS_SQL = (_WF + "," + FEED_EVENTS + "SELECT * FROM feed")

NEW_KILLS_SQL = (_WF + "," + FEED_EVENTS + """
        SELECT f.* FROM feed f WHERE NOT EXISTS (
          SELECT 1 FROM kill_events k WHERE k.msg_id = f.msg_id AND k.killer = f.killer
                                         AND k.victim = f.victim AND k.minute = f.minute)""")

DUPLICATE_DELIVERIES_SQL = ("WITH " + DECODED + """
        SELECT msg_id, CAST(count(*) AS BIGINT) AS deliveries, min(published_at) AS first_published_at,
               max(published_at) AS last_published_at, CAST(count(DISTINCT content) AS BIGINT) AS distinct_contents
        FROM decoded WHERE msg_id <> 0 GROUP BY msg_id HAVING count(*) >= 2""")

UNPARSED_SAMPLES_SQL = (_WF + """
        SELECT d.topic_partition, d.record_offset, d.msg_id,
               CASE WHEN d.content = '' THEN '(vazio)' ELSE substr(d.content, 1, 120) END AS content_head
        FROM decoded d WHERE NOT EXISTS (
          SELECT 1 FROM parsed p WHERE p.topic_partition = d.topic_partition AND p.record_offset = d.record_offset)""")

INGEST_METRICS_SQL = (_WF + """,
        found AS (SELECT topic_partition, record_offset, count(*) AS n FROM parsed GROUP BY 1, 2),
        firsts AS (SELECT msg_id, killer, victim, minute, topic_partition, record_offset FROM (
            SELECT *, row_number() OVER (PARTITION BY msg_id, killer, victim, minute
                                         ORDER BY topic_partition, record_offset) AS r FROM parsed) WHERE r = 1),
        fresh AS (SELECT f.* FROM firsts f WHERE NOT EXISTS (
            SELECT 1 FROM kill_events k WHERE k.msg_id = f.msg_id AND k.killer = f.killer
                                           AND k.victim = f.victim AND k.minute = f.minute)),
        news AS (SELECT topic_partition, record_offset, count(*) AS n FROM fresh GROUP BY 1, 2),
        per AS (SELECT d.topic_partition, d.record_offset, d.msg_id, CAST(coalesce(f.n, 0) AS BIGINT) AS kills_found,
                       CAST(coalesce(w.n, 0) AS BIGINT) AS kills_new
                FROM decoded d
                LEFT JOIN found f ON f.topic_partition = d.topic_partition AND f.record_offset = d.record_offset
                LEFT JOIN news w ON w.topic_partition = d.topic_partition AND w.record_offset = d.record_offset)
        SELECT *, CAST(sum(kills_new) OVER (PARTITION BY topic_partition ORDER BY record_offset
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_new
        FROM per""")

PLAYER_SESSIONS_SQL = (_WP + f""",
        t AS (SELECT nick, {_MS} AS t, side FROM parts WHERE msg_id <> 0),
        g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY nick ORDER BY t) IS NULL
                                  OR t - lag(t) OVER (PARTITION BY nick ORDER BY t) > 1800000 THEN 1 ELSE 0 END AS s
              FROM t),
        k AS (SELECT *, sum(s) OVER (PARTITION BY nick ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
        SELECT nick, make_timestamp(min(t) * 1000) AS session_start, make_timestamp(max(t) * 1000) AS session_end,
               CAST(count(*) FILTER (WHERE side = 0) AS BIGINT) AS kills,
               CAST(count(*) FILTER (WHERE side = 1) AS BIGINT) AS deaths
        FROM k GROUP BY nick, sid""")

CLAN_SWITCHES_SQL = (_WP + """,
        o AS (SELECT nick, clan, msg_id, lag(clan) OVER w AS prev, row_number() OVER w AS n FROM parts
              WINDOW w AS (PARTITION BY nick ORDER BY msg_id, line_no NULLS FIRST, killer, victim, minute, side))
        SELECT nick, CAST(row_number() OVER (PARTITION BY nick ORDER BY n) AS BIGINT) AS seq, msg_id,
               prev AS from_clan, clan AS to_clan
        FROM o WHERE prev IS NOT NULL AND prev <> clan""")

RECONCILE_STATS_SNAPSHOT_SQL = (_WS + """,
        j AS (SELECT coalesce(s.nick, r.nick) AS nick, s.nick IS NULL OR r.nick IS NULL AS missing,
                [s.clan, CAST(s.kills AS VARCHAR), CAST(s.deaths AS VARCHAR), CAST(s.kd AS VARCHAR),
                 CAST(s.kill_streak AS VARCHAR), CAST(s.death_streak AS VARCHAR),
                 CAST(s.cur_kill_streak AS VARCHAR), CAST(s.cur_death_streak AS VARCHAR)] AS sv,
                [r.clan, CAST(r.kills AS VARCHAR), CAST(r.deaths AS VARCHAR), CAST(r.kd AS VARCHAR),
                 CAST(r.kill_streak AS VARCHAR), CAST(r.death_streak AS VARCHAR),
                 CAST(r.cur_kill_streak AS VARCHAR), CAST(r.cur_death_streak AS VARCHAR)] AS rv
              FROM stats_snapshot s FULL OUTER JOIN stats r ON s.nick = r.nick),
        f AS (SELECT unnest(['clan', 'kills', 'deaths', 'kd', 'kill_streak', 'death_streak', 'cur_kill_streak',
                             'cur_death_streak']) AS field, unnest(range(1, 9)) AS i)
        SELECT j.nick, f.field, j.sv[f.i] AS snapshot_value, j.rv[f.i] AS rebuilt_value
        FROM j, f WHERE j.missing OR j.sv[f.i] IS DISTINCT FROM j.rv[f.i]""")

HEAVY_KILLERS_SQL = (_W + """
        SELECT killer AS nick, CAST(count(*) AS DOUBLE) AS kills,
               count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM stored) AS share
        FROM stored GROUP BY killer HAVING count(*) >= 0.01 * (SELECT count(*) FROM stored)""")

LOG_EVENT_COUNTS_SQL = (r"""
        SELECT service, CASE WHEN regexp_matches(line, '^[ \t\n\r]*\{') AND json_valid(line)
                              AND json_type(line) = 'OBJECT' AND json_type(line, '$.event') = 'VARCHAR'
                             THEN line->>'$.event' END AS event,
               CAST(count(*) AS BIGINT) AS lines
        FROM (SELECT DISTINCT * FROM service_logs) GROUP BY 1, 2""")

LOG_KILL_COUNTERS_SQL = (r"""
        WITH d AS (SELECT DISTINCT * FROM service_logs),
        j AS (SELECT logged_at, line FROM d WHERE regexp_matches(line, '^[ \t\n\r]*\{') AND json_valid(line)
                AND json_type(line) = 'OBJECT' AND json_type(line, '$.event') = 'VARCHAR'
                AND line->>'$.event' = 'kills_processed')
        SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
          CAST(coalesce(sum(CASE WHEN json_type(line, '$.kills_found') IN ('BIGINT', 'UBIGINT')
                                 THEN CAST(line->>'$.kills_found' AS BIGINT) ELSE 0 END), 0) AS BIGINT) AS kills_found,
          CAST(coalesce(sum(CASE WHEN json_type(line, '$.kills_new') IN ('BIGINT', 'UBIGINT')
                                 THEN CAST(line->>'$.kills_new' AS BIGINT) ELSE 0 END), 0) AS BIGINT) AS kills_new,
          max(CASE WHEN json_type(line, '$.total_new') IN ('BIGINT', 'UBIGINT')
                   THEN CAST(line->>'$.total_new' AS BIGINT) END) AS max_total_new
        FROM j GROUP BY 1""")

SESSION_DURATION_SQL = (_W + f""",
    span AS (SELECT count(*) AS n, min(msg_id) AS lo, max(msg_id) AS hi FROM stored),
    st AS (SELECT stop_id <> 0 AND last_msg_id >= stop_id - 1 AS stopped FROM session_state),
    m AS (SELECT CASE WHEN n = 0 OR lo = 0 THEN 'no_data' WHEN stopped THEN 'finished' ELSE 'running' END AS mode,
                 CASE WHEN n = 0 OR lo = 0 THEN NULL
                      WHEN stopped THEN (hi >> 22) - (lo >> 22)
                      ELSE {_NOW_MS} - ((lo >> 22) + 1420070400000) END AS ms FROM span, st)
    SELECT mode, CAST(ms AS BIGINT) AS duration_ms,
      CASE WHEN ms IS NULL THEN NULL
           WHEN ms // 1000 // 3600 > 0 THEN printf('%dh %02dm %02ds', ms // 1000 // 3600, (ms // 1000 // 60) % 60,
                                                   (ms // 1000) % 60)
           ELSE printf('%dm %02ds', ms // 1000 // 60, (ms // 1000) % 60) END AS duration_text
    FROM m""")

SESSION_SUMMARY_SQL = ("SELECT t.players, t.events, t.clans, s.status, s.stop_label, s.cursor, "
    "(SELECT poll_interval FROM session_state) AS poll_interval, d.mode, d.duration_ms, d.duration_text FROM ("
    + SESSION_TOTALS_SQL + ") t, (" + SESSION_STATUS_SQL + ") s, ("
    + SESSION_DURATION_SQL + ") d")

_WEEKS = _WP + f""",
weeks AS (
  SELECT nick, side, CAST(date_trunc('week', make_timestamp({_MS} * 1000)) AS DATE) AS week FROM parts WHERE msg_id <> 0)
"""

WEEKLY_LEADERBOARD_SQL = (_WEEKS + """,
ranked AS (
  SELECT week, nick, count(*) FILTER (WHERE side = 0) AS kills, count(*) FILTER (WHERE side = 1) AS deaths,
         rank() OVER (PARTITION BY week ORDER BY count(*) FILTER (WHERE side = 0) DESC) AS rank
  FROM weeks GROUP BY week, nick)
SELECT a.week, a.nick, a.kills, a.deaths, a.rank, b.rank AS previous_rank, b.rank - a.rank AS rank_change
FROM ranked a LEFT JOIN ranked b ON a.nick = b.nick AND a.week = b.week + 7
""")

PLAYER_RETENTION_SQL = (_WEEKS + """,
firsts AS (SELECT nick, min(week) AS cohort FROM weeks GROUP BY nick)
SELECT cohort AS cohort_week, CAST((week - cohort) // 7 AS INT) AS week_no, count(DISTINCT nick) AS players, size AS cohort_size,
       count(DISTINCT nick) / size AS share
FROM weeks JOIN firsts USING (nick) JOIN (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort) USING (cohort)
GROUP BY cohort, week, size
""")

AUDIT_EVENT_STORE_SQL = (_WF + "," + FEED_EVENTS + "," + STORED_EVENTS + """,
span AS (SELECT (SELECT min(msg_id) FROM decoded WHERE msg_id <> 0) AS lo, (SELECT last_msg_id FROM session_state) AS hi),
f AS (SELECT feed.* FROM feed, span WHERE msg_id BETWEEN lo AND hi),
s AS (SELECT stored.* FROM stored, span WHERE msg_id BETWEEN lo AND hi),
j AS (SELECT coalesce(f.msg_id, s.msg_id) AS msg_id, f.msg_id IS NOT NULL AS a, s.msg_id IS NOT NULL AS b,
             f.killer_clan <> s.killer_clan OR f.victim_clan <> s.victim_clan AS d
      FROM f FULL JOIN s ON f.msg_id = s.msg_id AND f.killer = s.killer AND f.victim = s.victim AND f.minute = s.minute)
SELECT CAST(make_timestamp(""" + _MS + """ * 1000) AS DATE) AS day, count(*) FILTER (WHERE a AND b), count(*) FILTER (WHERE NOT b),
       count(*) FILTER (WHERE NOT a), count(*) FILTER (WHERE d)
FROM j GROUP BY 1
""")

# Every statement by the name of the job it describes.
CLAN_STREAKS_SQL = (_WP + """,
        d AS (SELECT clan, msg_id, side, sum(side) OVER (PARTITION BY clan
                ORDER BY msg_id, line_no NULLS FIRST, killer, victim, minute, side ROWS UNBOUNDED PRECEDING) - side AS run FROM parts),
        r AS (SELECT clan, run, count(*) FILTER (WHERE side = 0) AS n, min(msg_id) FILTER (WHERE side = 0) AS a,
                     max(msg_id) FILTER (WHERE side = 0) AS b FROM d GROUP BY clan, run)
        SELECT clan, n, a, b FROM r QUALIFY row_number() OVER (PARTITION BY clan ORDER BY n DESC, run) = 1""")

CLAN_BATTLES_SQL = (_W + f""",
        e AS (SELECT least(killer_clan, victim_clan) AS ca, greatest(killer_clan, victim_clan) AS cb, {_MS} AS t, killer_clan, killer, victim
              FROM stored WHERE msg_id <> 0 AND killer_clan <> victim_clan),
        g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY ca, cb ORDER BY t) <= 300000 THEN 0 ELSE 1 END AS s FROM e),
        k AS (SELECT *, sum(s) OVER (PARTITION BY ca, cb ORDER BY t RANGE UNBOUNDED PRECEDING) AS no FROM g),
        f AS (SELECT ca, cb, no, count(DISTINCT nick) AS fighters
              FROM (SELECT ca, cb, no, unnest([killer, victim]) AS nick FROM k) GROUP BY ALL),
        b AS (SELECT ca, cb, no, min(t) AS t0, max(t) AS t1, count(*) FILTER (WHERE killer_clan = ca) AS ka,
                     count(*) FILTER (WHERE killer_clan = cb) AS kb FROM k GROUP BY ALL)
        SELECT ca, cb, make_timestamp(t0 * 1000), make_timestamp(t1 * 1000), ka, kb, fighters,
               CASE WHEN ka > kb THEN ca WHEN kb > ka THEN cb END
        FROM b JOIN f USING (ca, cb, no)""")

ARCHIVE_STREAM_SQL = """
        WITH r AS (SELECT DISTINCT topic_partition, record_offset, CAST(published_at AS TIMESTAMP) AS p FROM feed_records),
        l AS (SELECT *, record_offset - lag(record_offset) OVER (PARTITION BY topic_partition ORDER BY record_offset) - 1 AS lost FROM r)
        SELECT topic_partition, CAST(p AS DATE) AS day, count(*), min(record_offset), max(record_offset),
               CAST(coalesce(sum(lost), 0) AS BIGINT) FROM l GROUP BY ALL"""


ORACLES: dict[str, str] = {
    "clan_streaks": CLAN_STREAKS_SQL,
    "clan_battles": CLAN_BATTLES_SQL,
    "archive_stream": ARCHIVE_STREAM_SQL,
    "weekly_leaderboard": WEEKLY_LEADERBOARD_SQL,
    "player_retention": PLAYER_RETENTION_SQL,
    "audit_event_store": AUDIT_EVENT_STORE_SQL,
    "player_stats": PLAYER_STATS_SQL,
    "compact_kill_events": COMPACT_KILL_EVENTS_SQL,
    "participations": PARTICIPATIONS_SQL,
    "player_totals": PLAYER_TOTALS_SQL,
    "player_kd": PLAYER_KD_SQL,
    "player_clan": PLAYER_CLAN_SQL,
    "current_streaks": CURRENT_STREAKS_SQL,
    "best_streaks": BEST_STREAKS_SQL,
    "streak_tiers": STREAK_TIERS_SQL,
    "player_rank": PLAYER_RANK_SQL,
    "clan_list": CLAN_LIST_SQL,
    "clan_standings": CLAN_STANDINGS_SQL,
    "clan_scorecard": CLAN_SCORECARD_SQL,
    "clan_matchup": CLAN_MATCHUP_SQL,
    "clan_ranking": CLAN_RANKING_SQL,
    "kills_per_minute": KILLS_PER_MINUTE_SQL,
    "minute_intensity": MINUTE_INTENSITY_SQL,
    "recent_kills": RECENT_KILLS_SQL,
    "kills_per_hour": KILLS_PER_HOUR_SQL,
    "daily_player_activity": DAILY_PLAYER_ACTIVITY_SQL,
    "clan_vs_clan": CLAN_VS_CLAN_SQL,
    "self_kills": SELF_KILLS_SQL,
    "head_to_head": HEAD_TO_HEAD_SQL,
    "nemesis": NEMESIS_SQL,
    "revenge_kills": REVENGE_KILLS_SQL,
    "clock_offsets": CLOCK_OFFSETS_SQL,
    "validate_kill_events": VALIDATE_KILL_EVENTS_SQL,
    "validate_stats_snapshot": VALIDATE_STATS_SNAPSHOT_SQL,
    "session_totals": SESSION_TOTALS_SQL,
    "session_status": SESSION_STATUS_SQL,
    "snowflake_time": SNOWFLAKE_TIME_SQL,
    "log_severity": LOG_SEVERITY_SQL,
    "decode_messages": DECODE_MESSAGES_SQL,
    "split_lines": SPLIT_LINES_SQL,
    "parse_kills": PARSE_KILLS_SQL,
    "parse_kills_strict": PARSE_KILLS_STRICT_SQL,
    "dedup_kills": DEDUP_KILLS_SQL,
    "new_kills": NEW_KILLS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "unparsed_samples": UNPARSED_SAMPLES_SQL,
    "ingest_metrics": INGEST_METRICS_SQL,
    "player_sessions": PLAYER_SESSIONS_SQL,
    "clan_switches": CLAN_SWITCHES_SQL,
    "reconcile_stats_snapshot": RECONCILE_STATS_SNAPSHOT_SQL,
    "heavy_killers": HEAVY_KILLERS_SQL,
    "log_event_counts": LOG_EVENT_COUNTS_SQL,
    "log_kill_counters": LOG_KILL_COUNTERS_SQL,
    "session_duration": SESSION_DURATION_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
}
