"""Reference SQL for DuckDB: a second, independent statement of what the jobs return.

Each entry is a complete DuckDB query over the five raw input tables registered as
views under their own names (webhook_messages, landed_webhooks, spend_files,
spend_indexes, event_type_channels). The tests run them next to the Spark jobs and
compare results as multisets. Money is exact: decimals are summed, and quotients are
rounded half-up to cents with integer arithmetic, because DuckDB divides decimals as
doubles.
"""

from __future__ import annotations

# The bronze -> silver -> gold chain, shared by every reference query.
MEDALLION_CTES = r"""
WITH msg AS (
    SELECT message_id, body, received_at,
           CASE WHEN json_valid(body) THEN body END AS j
    FROM webhook_messages
),
msg_class AS (
    SELECT *,
           j IS NOT NULL AND (
               json_type(j) <> 'OBJECT'
               OR (json_exists(j, '$.payload') AND json_type(j, '$.payload') <> 'OBJECT')
               OR (json_type(j, '$.payload') = 'OBJECT'
                   AND json_exists(j, '$.payload.scheduled_event')
                   AND json_type(j, '$.payload.scheduled_event') <> 'OBJECT')
           ) AS dead
    FROM msg
),
new_bronze AS (
    SELECT lower(sha256(message_id)) AS event_id,
           CASE WHEN j IS NULL THEN 'unknown_event'
                WHEN NOT json_exists(j, '$.event') THEN 'unknown_event'
                ELSE j ->> '$.event' END AS event_name,
           j ->> '$.payload.uri' AS invitee_uri,
           j ->> '$.payload.scheduled_event.uri' AS scheduled_event_uri,
           CASE WHEN body IS NULL THEN '{}'
                WHEN j IS NULL THEN json_object('raw_body', body, 'parse_error', true)::VARCHAR
                ELSE body END AS raw_payload,
           received_at AS ingestion_timestamp,
           CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
           'scheduler_webhook' AS source_system
    FROM msg_class
    WHERE NOT dead
),
bronze AS (
    SELECT event_id, event_name, invitee_uri, scheduled_event_uri, raw_payload,
           ingestion_timestamp, ingestion_date, source_system
    FROM landed_webhooks
    UNION ALL
    SELECT * FROM new_bronze
),
flat AS (
    SELECT event_id, event_name, invitee_uri, scheduled_event_uri, ingestion_timestamp, ingestion_date,
           raw_payload ->> '$.payload.email' AS invitee_email,
           raw_payload ->> '$.payload.name' AS invitee_name,
           raw_payload ->> '$.payload.status' AS invitee_status,
           raw_payload ->> '$.payload.timezone' AS invitee_timezone,
           raw_payload ->> '$.payload.created_at' AS created_text,
           raw_payload ->> '$.payload.scheduled_event.start_time' AS start_text,
           raw_payload ->> '$.payload.scheduled_event.end_time' AS end_text,
           raw_payload ->> '$.payload.scheduled_event.name' AS meeting_name,
           raw_payload ->> '$.payload.scheduled_event.event_type' AS event_type_uri,
           raw_payload ->> '$.payload.scheduled_event.event_memberships[0].user' AS employee_id,
           raw_payload ->> '$.payload.scheduled_event.event_memberships[0].user_email' AS employee_email,
           raw_payload ->> '$.payload.scheduled_event.event_memberships[0].user_name' AS employee_name,
           raw_payload ->> '$.payload.tracking.utm_source' AS utm_source,
           raw_payload ->> '$.payload.tracking.utm_campaign' AS utm_campaign
    FROM bronze
    WHERE event_name = 'invitee.created'
),
timed AS (
    SELECT *,
           TRY_CAST(CASE WHEN regexp_matches(created_text, '(?i)(z|[+-]\d{2}(:?\d{2})?)$') THEN created_text
                         ELSE created_text || 'Z' END AS TIMESTAMPTZ) AS booking_created_at,
           TRY_CAST(CASE WHEN regexp_matches(start_text, '(?i)(z|[+-]\d{2}(:?\d{2})?)$') THEN start_text
                         ELSE start_text || 'Z' END AS TIMESTAMPTZ) AS meeting_start_time,
           TRY_CAST(CASE WHEN regexp_matches(end_text, '(?i)(z|[+-]\d{2}(:?\d{2})?)$') THEN end_text
                         ELSE end_text || 'Z' END AS TIMESTAMPTZ) AS meeting_end_time
    FROM flat
),
attributed AS (
    SELECT t.*, m.channel,
           CAST(t.booking_created_at AT TIME ZONE 'UTC' AS DATE) AS booking_date,
           CAST(t.meeting_start_time AT TIME ZONE 'UTC' AS DATE) AS meeting_date,
           CAST(hour(t.meeting_start_time AT TIME ZONE 'UTC') AS INTEGER) AS meeting_hour,
           CAST(dayofweek(t.meeting_start_time AT TIME ZONE 'UTC') + 1 AS INTEGER) AS meeting_day_of_week
    FROM timed t JOIN event_type_channels m ON t.event_type_uri = m.event_type_uri
),
silver AS (
    SELECT * FROM attributed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp) = 1
),
silver_by_invitee AS (
    SELECT * FROM attributed
    QUALIFY row_number() OVER (PARTITION BY invitee_uri, CASE WHEN invitee_uri IS NULL THEN event_id END
                               ORDER BY ingestion_timestamp, event_id) = 1
),
spend_elems AS (
    SELECT delivery_id, source_file_name, landed_at,
           unnest(json_extract(content, '$[*]')) AS e
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS jc FROM spend_files)
    WHERE json_type(jc) = 'ARRAY'
),
bronze_spend AS (
    SELECT e ->> '$.date' AS date, e ->> '$.channel' AS channel, e ->> '$.spend' AS spend,
           e::VARCHAR AS raw_record, source_file_name, landed_at AS ingestion_timestamp,
           CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
           'public_s3_marketing_spend' AS source_system
    FROM spend_elems
),
norm_spend AS (
    SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS spend_date,
           lower(trim(channel, ' ')) AS channel,
           CASE WHEN regexp_full_match(spend, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(spend AS DECIMAL(28, 9)) END AS amount,
           source_file_name, source_system, ingestion_date
    FROM bronze_spend
),
silver_spend AS (
    SELECT * FROM norm_spend
    WHERE spend_date IS NOT NULL AND channel IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY spend_date, channel, source_file_name
                               ORDER BY ingestion_date DESC, amount DESC) = 1
),
daily AS (
    SELECT booking_date, channel, count(*) AS total_bookings,
           count(DISTINCT invitee_email) AS unique_leads, count(DISTINCT event_id) AS unique_events,
           min(booking_created_at) AS first_booking_time, max(booking_created_at) AS last_booking_time
    FROM silver GROUP BY booking_date, channel
),
slots AS (
    SELECT meeting_date, meeting_day_of_week, meeting_hour, channel, count(*) AS total_bookings,
           count(DISTINCT invitee_email) AS unique_leads
    FROM silver GROUP BY meeting_date, meeting_day_of_week, meeting_hour, channel
),
host_load AS (
    SELECT employee_id, employee_name, employee_email, channel, count(*) AS total_meetings,
           count(DISTINCT invitee_email) AS unique_leads,
           min(meeting_start_time) AS first_meeting_time, max(meeting_start_time) AS last_meeting_time
    FROM silver GROUP BY employee_id, employee_name, employee_email, channel
),
spend_totals AS (
    SELECT spend_date, channel, sum(amount) AS total_spend FROM silver_spend GROUP BY spend_date, channel
),
cpb_exact AS (
    SELECT COALESCE(d.booking_date, s.spend_date) AS report_date,
           COALESCE(d.channel, s.channel) AS channel,
           COALESCE(d.total_bookings, 0) AS total_bookings,
           COALESCE(d.unique_leads, 0) AS unique_leads,
           COALESCE(d.unique_events, 0) AS unique_events,
           COALESCE(round(s.total_spend, 2), 0) AS spend_cents,
           CAST(COALESCE(s.total_spend, 0) * 1000000000 AS HUGEINT) AS spend_units
    FROM daily d FULL OUTER JOIN spend_totals s
      ON d.booking_date = s.spend_date AND d.channel = s.channel
),
cpb AS (
    SELECT report_date, channel, total_bookings, unique_leads, unique_events,
           CAST(spend_cents AS DOUBLE) AS total_spend,
           CASE WHEN total_bookings = 0 THEN NULL
                ELSE sign(spend_units) * ((2 * abs(spend_units) + total_bookings * 10000000)
                                          // (2 * total_bookings * 10000000)) / 100.0 END AS cpb,
           spend_cents
    FROM cpb_exact
),
matched AS (
    SELECT * FROM cpb WHERE total_bookings > 0
),
idx AS (
    SELECT fetch_id, account_id, fetched_at, CASE WHEN json_valid(content) THEN content END AS jc
    FROM spend_indexes
),
idx_latest AS (
    SELECT fetch_id, account_id, fetched_at, jc,
           list_max(list_filter(
               list_transform(
                   list_filter(CASE json_type(jc) WHEN 'OBJECT' THEN json_extract(jc, '$.files[*]')
                                                  WHEN 'ARRAY' THEN json_extract(jc, '$[*]') END,
                               lambda x: json_type(x) = 'VARCHAR'),
                   lambda x: x ->> '$'),
               lambda n: starts_with(n, 'spend_data_') AND ends_with(n, '.json'))) AS latest_file
    FROM idx
),
latest_files AS (
    SELECT fetch_id, account_id, fetched_at, latest_file,
           CASE WHEN jc IS NULL THEN 'unreadable' WHEN latest_file IS NULL THEN 'no_match' ELSE 'ok' END AS status
    FROM idx_latest
),
fetch_delivery AS (
    SELECT l.fetch_id, l.fetched_at, l.latest_file, f.delivery_id, f.landed_at, f.content
    FROM latest_files l JOIN spend_files f
      ON f.source_file_name = l.latest_file AND f.landed_at <= l.fetched_at
    WHERE l.status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY l.fetch_id ORDER BY f.landed_at DESC, f.delivery_id DESC) = 1
),
daily_winners AS (
    SELECT * FROM fetch_delivery
    WHERE json_type(CASE WHEN json_valid(content) THEN content END) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), latest_file
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
stream_winners AS (
    SELECT * FROM spend_files
    WHERE json_type(CASE WHEN json_valid(content) THEN content END) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY CAST(landed_at AT TIME ZONE 'UTC' AS DATE), source_file_name
                               ORDER BY landed_at DESC, delivery_id DESC) = 1
)
"""


def _spend_records(source: str, file_column: str, time_column: str) -> str:
    """Bronze spend rows of every array element of the deliveries in ``source``."""
    return f"""
        SELECT e ->> '$.date' AS date, e ->> '$.channel' AS channel, e ->> '$.spend' AS spend,
               e::VARCHAR AS raw_record, {file_column} AS source_file_name, {time_column} AS ingestion_timestamp,
               CAST({time_column} AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
               'public_s3_marketing_spend' AS source_system
        FROM (SELECT *, unnest(json_extract(content, '$[*]')) AS e FROM {source})"""


def _cents_ratio(cents_sum: str, count: str) -> str:
    """Half-up cents of ``cents_sum / count`` for a 2-decimal sum, as DuckDB integer arithmetic."""
    units = f"CAST({cents_sum} * 100 AS HUGEINT)"
    return f"(sign({units}) * ((2 * abs({units}) + {count}) // (2 * {count})) / 100.0)"


_CPB_COLUMNS = "report_date, channel, total_bookings, unique_leads, unique_events, total_spend, cpb"
_APRIL = "DATE '2026-04-01' AND DATE '2026-04-30'"
_PAID_SOCIAL = "('facebook_paid_ads', 'tiktok_paid_ads')"

# Leads, cancellations and meetings, each starting from the shared chain.
_LEADS = """
    SELECT *, lower(trim(invitee_email, ' ')) AS lead FROM {source}
    WHERE lower(trim(invitee_email, ' ')) <> '' AND booking_created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead ORDER BY booking_created_at, event_id) = 1"""
_CANCELED = "SELECT invitee_uri FROM bronze WHERE event_name = 'invitee.canceled' AND invitee_uri IS NOT NULL"


def _spend_per(counts: str, columns: str, divisor: str, name: str) -> str:
    """``counts`` (report_date, channel, ...) matched with daily spend; cost per ``divisor`` in half-up cents."""
    units = "CAST(COALESCE(s.total_spend, 0) * 1000000000 AS HUGEINT)"
    n = f"COALESCE({divisor}, 0)"
    zeroed = ", ".join(f"COALESCE({c}, 0) AS {c}" for c in columns.split(", "))
    return f"""
        SELECT COALESCE(c.report_date, s.spend_date) AS report_date, COALESCE(c.channel, s.channel) AS channel,
               {zeroed}, CAST(COALESCE(round(s.total_spend, 2), 0) AS DOUBLE) AS total_spend,
               CASE WHEN {n} > 0 THEN sign({units}) * ((2 * abs({units}) + {n} * 10000000)
                                                      // (2 * {n} * 10000000)) / 100.0 END AS {name}
        FROM ({counts}) c FULL OUTER JOIN spend_totals s ON c.report_date = s.spend_date AND c.channel = s.channel"""


_MEETINGS = f"""
    SELECT * FROM (
        SELECT * FROM silver
        WHERE scheduled_event_uri IS NOT NULL
          AND (invitee_uri IS NULL OR invitee_uri NOT IN ({_CANCELED}))
        QUALIFY row_number() OVER (PARTITION BY scheduled_event_uri ORDER BY ingestion_timestamp, event_id) = 1)
    WHERE employee_id IS NOT NULL AND meeting_end_time > meeting_start_time"""

_SELECTS = {
    "cost_per_new_lead": _spend_per(
        f"SELECT booking_date AS report_date, channel, count(*) AS new_leads "
        f"FROM ({_LEADS.format(source='silver')}) GROUP BY ALL", "new_leads", "new_leads", "cost_per_lead"),
    "cost_per_kept_booking": _spend_per(
        f"""SELECT booking_date AS report_date, channel, count(*) AS total_bookings,
                   count(*) FILTER (gone) AS canceled_bookings, count(*) FILTER (NOT gone) AS kept_bookings
            FROM (SELECT *, invitee_uri IS NOT NULL AND invitee_uri IN ({_CANCELED}) AS gone FROM silver_by_invitee)
            GROUP BY ALL""",
        "total_bookings, canceled_bookings, kept_bookings", "kept_bookings", "cost_per_kept"),
    "campaign_results": f"""
        SELECT b.channel, b.utm_campaign, count(*) AS total_bookings,
               count(*) FILTER (b.invitee_uri IS NOT NULL AND b.invitee_uri IN ({_CANCELED})) AS canceled_bookings,
               count(n.event_id) AS new_leads
        FROM silver_by_invitee b LEFT JOIN ({_LEADS.format(source='silver_by_invitee')}) n USING (event_id)
        GROUP BY b.channel, b.utm_campaign""",
    "ad_conversion_upload": f"""
        SELECT b.event_id AS conversion_id, b.channel, b.booking_created_at AS conversion_time,
               sha256(lower(trim(b.invitee_email, ' '))) AS hashed_email, s.utm_campaign
        FROM silver_by_invitee b LEFT JOIN silver s USING (event_id)
        WHERE lower(trim(b.invitee_email, ' ')) <> '' AND b.booking_created_at IS NOT NULL
          AND (b.invitee_uri IS NULL OR b.invitee_uri NOT IN ({_CANCELED}))""",
    "replay_dead_letters": """
        SELECT lower(sha256(message_id)) AS event_id,
               CASE WHEN json_exists(j, '$.event') THEN j ->> '$.event' ELSE 'unknown_event' END AS event_name,
               j ->> '$.payload.uri' AS invitee_uri, j ->> '$.payload.scheduled_event.uri' AS scheduled_event_uri,
               body AS raw_payload, received_at AS ingestion_timestamp,
               CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date, 'scheduler_webhook' AS source_system
        FROM msg_class
        WHERE dead AND json_type(j) = 'OBJECT' AND message_id NOT IN (SELECT message_id FROM msg_class WHERE NOT dead)
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, body) = 1""",
    "host_calendar_clashes": f"""
        SELECT employee_id, meeting_date, count(*) AS meetings, count(*) FILTER (sharing > 1) AS clashing_meetings,
               max(at_start) AS max_parallel
        FROM (SELECT m.employee_id, m.meeting_date, m.event_id, count(*) AS sharing,
                     count(*) FILTER (o.meeting_start_time <= m.meeting_start_time) AS at_start
              FROM ({_MEETINGS}) m JOIN ({_MEETINGS}) o
                ON o.employee_id = m.employee_id AND o.meeting_start_time < m.meeting_end_time
               AND m.meeting_start_time < o.meeting_end_time
              GROUP BY ALL)
        GROUP BY employee_id, meeting_date""",
    "backfill_missed_spend": """
        SELECT e ->> '$.date' AS date, e ->> '$.channel' AS channel, e ->> '$.spend' AS spend,
               e::VARCHAR AS raw_record, source_file_name, 'public_s3_marketing_spend' AS source_system
        FROM (SELECT source_file_name, unnest(json_extract(content, '$[*]')) AS e
              FROM (SELECT * FROM stream_winners
                    QUALIFY row_number() OVER (PARTITION BY source_file_name
                                               ORDER BY landed_at DESC, delivery_id DESC) = 1)
              WHERE source_file_name IN (
                        SELECT x ->> '$' FROM (
                            SELECT unnest(CASE json_type(jc) WHEN 'OBJECT' THEN json_extract(jc, '$.files[*]')
                                                             WHEN 'ARRAY' THEN json_extract(jc, '$[*]') END) AS x
                            FROM idx)
                        WHERE json_type(x) = 'VARCHAR')
                AND starts_with(source_file_name, 'spend_data_') AND ends_with(source_file_name, '.json')
                AND source_file_name NOT IN (SELECT latest_file FROM daily_winners))""",
    "dead_letter_messages": "SELECT message_id, body, received_at FROM msg_class WHERE dead",
    "land_webhook_messages": "SELECT * FROM new_bronze",
    "stream_webhook_landing": "SELECT * FROM new_bronze",
    "latest_spend_file": "SELECT * FROM latest_files",
    "ingest_daily_spend": _spend_records("daily_winners", "latest_file", "fetched_at"),
    "stream_spend_files": _spend_records("stream_winners", "source_file_name", "landed_at"),
    "webhook_landing_receipt":
        "SELECT ingestion_date, count(*) AS records_loaded FROM new_bronze GROUP BY ingestion_date",
    "silver_bookings": """
        SELECT event_id, event_id AS booking_id, event_name, invitee_uri, scheduled_event_uri,
               scheduled_event_uri AS meeting_id, invitee_email, invitee_name, invitee_status, invitee_timezone,
               booking_created_at, booking_date, meeting_start_time, meeting_end_time, meeting_date, meeting_hour,
               meeting_day_of_week, meeting_name, event_type_uri, employee_id, employee_email, employee_name,
               utm_source, utm_campaign, channel, ingestion_timestamp, ingestion_date
        FROM silver""",
    "silver_bookings_by_invitee": """
        SELECT event_id, invitee_uri, invitee_email, booking_created_at, booking_date, meeting_start_time,
               employee_id, channel, ingestion_timestamp
        FROM silver_by_invitee""",
    "ingest_spend_records": "SELECT * FROM bronze_spend",
    "rejected_spend_files": """
        SELECT delivery_id, source_file_name, landed_at,
               CASE WHEN NOT json_valid(content) THEN 'not_json' ELSE 'not_array' END AS reason
        FROM spend_files
        WHERE NOT json_valid(content) OR json_type(CASE WHEN json_valid(content) THEN content END) <> 'ARRAY'""",
    "spend_ingestion_receipt": """
        SELECT delivery_id, source_file_name, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
               CAST(json_array_length(content) AS BIGINT) AS records_loaded
        FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS jc FROM spend_files)
        WHERE json_type(jc) = 'ARRAY'""",
    "silver_spend": """
        SELECT spend_date, channel, CAST(amount AS DOUBLE) AS spend, source_file_name, source_system, ingestion_date
        FROM silver_spend""",
    "missing_spend_count": "SELECT count(*) FILTER (WHERE amount IS NULL) AS missing_spend_count FROM norm_spend",
    "daily_calls_by_source": "SELECT * FROM daily",
    "booking_time_slot": "SELECT * FROM slots",
    "employee_meeting_load": "SELECT * FROM host_load",
    "employee_performance": """
        SELECT employee_name, employee_email, channel, count(*) AS total_meetings,
               count(DISTINCT invitee_email) AS unique_leads,
               min(meeting_start_time) AS first_meeting_time, max(meeting_start_time) AS last_meeting_time
        FROM silver GROUP BY employee_name, employee_email, channel""",
    "daily_spend": "SELECT spend_date, channel, CAST(total_spend AS DOUBLE) AS total_spend FROM spend_totals",
    "cpb_by_channel": f"SELECT {_CPB_COLUMNS} FROM cpb",
    "matched_cpb_rows": f"SELECT {_CPB_COLUMNS} FROM matched",
    "spend_without_bookings": f"SELECT {_CPB_COLUMNS} FROM cpb WHERE total_spend > 0 AND total_bookings = 0",
    "cpb_detail_filtered":
        f"SELECT {_CPB_COLUMNS} FROM cpb WHERE report_date BETWEEN {_APRIL} AND channel IN {_PAID_SOCIAL}",
    "booking_breakdowns": """
        SELECT 'total' AS breakdown, CAST(NULL AS DATE) AS booking_date, CAST(NULL AS DATE) AS meeting_date,
               NULL AS meeting_day_of_week, NULL AS meeting_hour, NULL AS channel,
               NULL AS employee_name, NULL AS employee_email, count(*) AS total_bookings
        FROM silver HAVING count(*) > 0
        UNION ALL BY NAME SELECT 'channel' AS breakdown, channel, count(*) AS total_bookings FROM silver GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'booking_day' AS breakdown, booking_date, channel, count(*) AS total_bookings FROM silver GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'meeting_day' AS breakdown, meeting_date, channel, count(*) AS total_bookings FROM silver GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'weekday' AS breakdown, meeting_day_of_week, count(*) AS total_bookings FROM silver GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'hour' AS breakdown, meeting_hour, count(*) AS total_bookings FROM silver GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'hour_by_channel' AS breakdown, meeting_hour, channel, count(*) AS total_bookings
        FROM silver GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'weekday_and_hour' AS breakdown, meeting_day_of_week, meeting_hour, count(*) AS total_bookings
        FROM silver GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'host' AS breakdown, employee_name, employee_email, count(*) AS total_bookings
        FROM silver GROUP BY ALL""",
    "booking_count": "SELECT count(*) AS total_events FROM silver",
    "bookings_by_channel": "SELECT channel, count(*) AS total_bookings FROM silver GROUP BY channel",
    "spend_by_channel": """
        SELECT channel, CAST(round(sum(amount), 2) AS DOUBLE) AS total_spend FROM silver_spend GROUP BY channel""",
    "total_bookings": "SELECT CAST(sum(total_bookings) AS BIGINT) AS total_bookings FROM daily",
    "channel_booking_totals":
        "SELECT channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings FROM daily GROUP BY channel",
    "channel_cpb": f"""
        SELECT channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings,
               CAST(sum(spend_cents) AS DOUBLE) AS total_spend,
               {_cents_ratio('sum(spend_cents)', 'sum(total_bookings)')} AS cpb
        FROM matched GROUP BY channel""",
    "daily_booking_trend": """
        SELECT booking_date, channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM daily GROUP BY booking_date, channel""",
    "booking_trend_filtered": f"""
        SELECT booking_date, channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM daily WHERE booking_date BETWEEN {_APRIL} AND channel IN {_PAID_SOCIAL}
        GROUP BY booking_date, channel""",
    "bookings_by_hour":
        "SELECT meeting_hour, CAST(sum(total_bookings) AS BIGINT) AS total_bookings FROM slots GROUP BY meeting_hour",
    "bookings_by_weekday": """
        SELECT meeting_day_of_week, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM slots GROUP BY meeting_day_of_week""",
    "meeting_trend": """
        SELECT meeting_date, channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM slots WHERE meeting_date IS NOT NULL GROUP BY meeting_date, channel""",
    "meeting_trend_filtered": f"""
        SELECT meeting_date, channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM slots WHERE meeting_date BETWEEN {_APRIL} AND channel IN {_PAID_SOCIAL}
        GROUP BY meeting_date, channel""",
    "hourly_by_channel": """
        SELECT meeting_hour, channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM slots WHERE meeting_hour IS NOT NULL GROUP BY meeting_hour, channel""",
    "hourly_by_channel_filtered": f"""
        SELECT meeting_hour, channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM slots WHERE meeting_hour IS NOT NULL AND meeting_date BETWEEN {_APRIL} AND channel IN {_PAID_SOCIAL}
        GROUP BY meeting_hour, channel""",
    "weekday_hour_heatmap": """
        SELECT meeting_day_of_week, meeting_hour, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM slots WHERE meeting_day_of_week IS NOT NULL AND meeting_hour IS NOT NULL
        GROUP BY meeting_day_of_week, meeting_hour""",
    "heatmap_default_view": """
        SELECT meeting_day_of_week, meeting_hour, CAST(sum(total_bookings) AS BIGINT) AS total_bookings
        FROM slots, (SELECT min(report_date) AS lo, max(report_date) AS hi FROM cpb) b
        WHERE meeting_day_of_week IS NOT NULL AND meeting_hour IS NOT NULL
          AND (b.lo IS NULL OR b.hi IS NULL OR meeting_date BETWEEN b.lo AND b.hi)
          AND channel IN (SELECT channel FROM cpb WHERE channel IS NOT NULL)
        GROUP BY meeting_day_of_week, meeting_hour""",
    "employee_totals": """
        SELECT employee_name, employee_email, CAST(sum(total_meetings) AS BIGINT) AS total_meetings,
               CAST(sum(unique_leads) AS BIGINT) AS unique_leads
        FROM host_load GROUP BY employee_name, employee_email""",
    "employee_summary": """
        SELECT employee_name, employee_email, CAST(sum(total_meetings) AS BIGINT) AS total_meetings,
               CAST(sum(unique_leads) AS BIGINT) AS unique_leads
        FROM host_load WHERE employee_name IS NOT NULL AND employee_email IS NOT NULL
        GROUP BY employee_name, employee_email""",
    "employee_summary_filtered": f"""
        SELECT employee_name, employee_email, CAST(sum(total_meetings) AS BIGINT) AS total_meetings,
               CAST(sum(unique_leads) AS BIGINT) AS unique_leads
        FROM host_load WHERE employee_name IS NOT NULL AND employee_email IS NOT NULL
          AND channel IN {_PAID_SOCIAL}
        GROUP BY employee_name, employee_email""",
    "employee_load_kpis": """
        SELECT CAST(sum(total_meetings) AS BIGINT) AS total_meetings, CAST(max(total_meetings) AS BIGINT) AS max_meetings,
               CAST(min(total_meetings) AS BIGINT) AS min_meetings
        FROM (SELECT sum(total_meetings) AS total_meetings FROM host_load
              WHERE employee_name IS NOT NULL AND employee_email IS NOT NULL
              GROUP BY employee_name, employee_email)""",
    "available_channels": "SELECT DISTINCT channel FROM cpb WHERE channel IS NOT NULL",
    "report_date_bounds": "SELECT min(report_date) AS min_date, max(report_date) AS max_date FROM cpb",
    "headline_kpis": f"""
        SELECT CAST(COALESCE(sum(total_bookings), 0) AS BIGINT) AS total_bookings,
               CAST(COALESCE(sum(unique_leads), 0) AS BIGINT) AS unique_leads,
               CAST(COALESCE(sum(spend_cents), 0) AS DOUBLE) AS total_spend,
               CASE WHEN COALESCE(sum(total_bookings), 0) = 0 THEN 0.0
                    ELSE {_cents_ratio('sum(spend_cents)', 'sum(total_bookings)')} END AS avg_cpb
        FROM matched""",
    "top_channel": """
        SELECT COALESCE((SELECT channel FROM matched GROUP BY channel
                         ORDER BY sum(total_bookings) DESC, channel LIMIT 1), 'N/A') AS top_channel""",
    "dashboard_kpis_filtered": f"""
        SELECT CAST(COALESCE(sum(total_bookings), 0) AS BIGINT) AS total_bookings,
               CAST(COALESCE(sum(unique_leads), 0) AS BIGINT) AS unique_leads,
               CAST(COALESCE(sum(spend_cents), 0) AS DOUBLE) AS total_spend,
               CASE WHEN COALESCE(sum(total_bookings), 0) = 0 THEN 0.0
                    ELSE {_cents_ratio('sum(spend_cents)', 'sum(total_bookings)')} END AS avg_cpb,
               COALESCE((SELECT channel FROM matched
                         WHERE report_date BETWEEN {_APRIL} AND channel IN {_PAID_SOCIAL}
                         GROUP BY channel ORDER BY sum(total_bookings) DESC, channel LIMIT 1), 'N/A') AS top_channel
        FROM matched WHERE report_date BETWEEN {_APRIL} AND channel IN {_PAID_SOCIAL}""",
    "channel_leaderboard": f"""
        SELECT channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings,
               CAST(sum(unique_leads) AS BIGINT) AS unique_leads,
               CAST(sum(spend_cents) AS DOUBLE) AS total_spend,
               {_cents_ratio('sum(spend_cents)', 'sum(total_bookings)')} AS cpb
        FROM matched GROUP BY channel""",
    "channel_leaderboard_filtered": f"""
        SELECT channel, CAST(sum(total_bookings) AS BIGINT) AS total_bookings,
               CAST(sum(unique_leads) AS BIGINT) AS unique_leads,
               CAST(sum(spend_cents) AS DOUBLE) AS total_spend,
               {_cents_ratio('sum(spend_cents)', 'sum(total_bookings)')} AS cpb
        FROM matched WHERE report_date BETWEEN {_APRIL} AND channel IN {_PAID_SOCIAL}
        GROUP BY channel""",
    "null_channel_count": "SELECT count(*) FILTER (WHERE channel IS NULL) AS null_channel_count FROM silver",
    "duplicate_bookings": """
        SELECT event_id, count(*) AS duplicate_count FROM bronze
        WHERE event_name = 'invitee.created' GROUP BY event_id HAVING count(*) > 1""",
    "duplicate_invitee_bookings": """
        SELECT invitee_uri, count(*) AS booking_rows FROM silver
        WHERE invitee_uri IS NOT NULL GROUP BY invitee_uri HAVING count(*) > 1""",
    "unmapped_event_types": """
        SELECT event_type_uri, count(DISTINCT event_id) AS unattributed_bookings
        FROM flat f
        WHERE NOT EXISTS (SELECT 1 FROM event_type_channels m WHERE m.event_type_uri = f.event_type_uri)
        GROUP BY event_type_uri""",
    "spend_fetch_errors": """
        SELECT fetch_id, account_id, fetched_at, latest_file, status AS error
        FROM latest_files WHERE status <> 'ok'
        UNION ALL
        SELECT fetch_id, account_id, fetched_at, latest_file, 'missing_file'
        FROM latest_files l
        WHERE status = 'ok' AND NOT EXISTS (
            SELECT 1 FROM spend_files f WHERE f.source_file_name = l.latest_file AND f.landed_at <= l.fetched_at)
        UNION ALL
        SELECT d.fetch_id, l.account_id, d.fetched_at, d.latest_file, 'rejected_file'
        FROM fetch_delivery d JOIN latest_files l ON l.fetch_id = d.fetch_id
        WHERE json_type(CASE WHEN json_valid(d.content) THEN d.content END) IS DISTINCT FROM 'ARRAY'""",
    "spend_restatements": r"""
        SELECT v.source_file_name, v.landed_at, v.records, v.total_spend,
               (SELECT count(*) FROM silver_spend k
                WHERE k.source_file_name = v.source_file_name AND k.ingestion_date = v.ingestion_date) AS kept_records
        FROM (SELECT source_file_name, ingestion_timestamp AS landed_at, ingestion_date, count(*) AS records,
                     CAST(round(sum(CASE WHEN regexp_full_match(spend, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                         THEN TRY_CAST(spend AS DECIMAL(28, 9)) END), 2) AS DOUBLE) AS total_spend
              FROM bronze_spend GROUP BY ALL) v
        QUALIFY count(*) OVER (PARTITION BY v.source_file_name) > 1""",
    "booking_landing_delay": """
        SELECT booking_date, channel, count(*) AS bookings,
               count(*) FILTER (WHERE epoch_us(ingestion_timestamp) - epoch_us(booking_created_at) > 3600000000)
                   AS late_bookings,
               round(max(epoch_us(ingestion_timestamp) - epoch_us(booking_created_at)) / 3600000000.0, 2)
                   AS max_delay_hours
        FROM silver GROUP BY booking_date, channel""",
    "gold_reconciliation": """
        SELECT (SELECT count(*) FROM silver) AS silver_rows,
               (SELECT COALESCE(sum(total_bookings), 0) FROM daily) AS daily_total,
               (SELECT COALESCE(sum(total_bookings), 0) FROM slots) AS slot_total,
               (SELECT COALESCE(sum(total_meetings), 0) FROM host_load) AS employee_total,
               (SELECT COALESCE(sum(total_bookings), 0) FROM cpb) AS cpb_total""",
}

_GOLD_COUNTS = """
        SELECT 'gold_daily_calls_by_source' AS table_name, count(*) AS row_count FROM daily
        UNION ALL SELECT 'gold_booking_time_slot', count(*) FROM slots
        UNION ALL SELECT 'gold_employee_meeting_load', count(*) FROM host_load
        UNION ALL SELECT 'gold_cpb_by_channel', count(*) FROM cpb"""
_ALL_COUNTS = """
        SELECT 'silver_booking_events_clean' AS table_name, count(*) AS row_count FROM silver
        UNION ALL SELECT 'silver_marketing_spend_clean', count(*) FROM silver_spend
        UNION ALL""" + _GOLD_COUNTS.replace(" AS table_name", "").replace(" AS row_count", "")
_SELECTS["refresh_gold"] = _GOLD_COUNTS
_SELECTS["full_refresh"] = _ALL_COUNTS
_SELECTS["register_report_tables"] = _ALL_COUNTS

REFERENCE_SQL: dict[str, str] = {name: MEDALLION_CTES + sel for name, sel in _SELECTS.items()}
# The same tables, built step by step.
REFERENCE_SQL["merge_spend_days"] = REFERENCE_SQL["stream_spend_files"]
REFERENCE_SQL["silver_bookings_incremental"] = REFERENCE_SQL["silver_bookings"]
