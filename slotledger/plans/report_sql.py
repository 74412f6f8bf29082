"""The report and data-quality SQL that analysts run over the registered tables.

Each statement reads the catalog tables by their registered names, so it runs in the
database that ``register_warehouse`` fills. Money is summed as decimals and rounded
half-up to cents.
"""

REPORT_SQL = {
    "booking_count": """
        SELECT COUNT(*) AS total_events FROM silver_booking_events_clean""",
    "bookings_by_channel": """
        SELECT channel, COUNT(*) AS total_bookings
        FROM silver_booking_events_clean
        GROUP BY channel ORDER BY total_bookings DESC, channel""",
    "spend_by_channel": """
        SELECT channel, CAST(ROUND(SUM(CAST(spend AS DECIMAL(28, 9))), 2) AS DOUBLE) AS total_spend
        FROM silver_marketing_spend_clean
        GROUP BY channel ORDER BY total_spend DESC, channel""",
    "total_bookings": """
        SELECT SUM(total_bookings) AS total_bookings FROM gold_daily_calls_by_source""",
    "channel_booking_totals": """
        SELECT channel, SUM(total_bookings) AS total_bookings
        FROM gold_daily_calls_by_source
        GROUP BY channel ORDER BY total_bookings DESC, channel""",
    "channel_cpb": """
        SELECT channel, SUM(total_bookings) AS total_bookings,
               CAST(ROUND(SUM(CAST(total_spend AS DECIMAL(24, 2))), 2) AS DOUBLE) AS total_spend,
               CAST(ROUND(SUM(CAST(total_spend AS DECIMAL(24, 2)))
                          / CAST(NULLIF(SUM(total_bookings), 0) AS DECIMAL(19, 0)), 2) AS DOUBLE) AS cpb
        FROM gold_cpb_by_channel
        WHERE total_bookings > 0
        GROUP BY channel ORDER BY cpb, channel""",
    "daily_booking_trend": """
        SELECT booking_date, channel, SUM(total_bookings) AS total_bookings
        FROM gold_daily_calls_by_source
        GROUP BY booking_date, channel ORDER BY booking_date, channel""",
    "bookings_by_hour": """
        SELECT meeting_hour, SUM(total_bookings) AS total_bookings
        FROM gold_booking_time_slot
        GROUP BY meeting_hour ORDER BY meeting_hour""",
    "bookings_by_weekday": """
        SELECT meeting_day_of_week, SUM(total_bookings) AS total_bookings
        FROM gold_booking_time_slot
        GROUP BY meeting_day_of_week ORDER BY meeting_day_of_week""",
    "employee_totals": """
        SELECT employee_name, employee_email,
               SUM(total_meetings) AS total_meetings, SUM(unique_leads) AS unique_leads
        FROM gold_employee_meeting_load
        GROUP BY employee_name, employee_email
        ORDER BY total_meetings DESC, employee_name, employee_email""",
    "null_channel_count": """
        SELECT COUNT(*) AS null_channel_count FROM silver_booking_events_clean WHERE channel IS NULL""",
    "duplicate_bookings": """
        SELECT event_id, COUNT(*) AS duplicate_count
        FROM silver_booking_events_clean
        GROUP BY event_id HAVING COUNT(*) > 1
        ORDER BY duplicate_count DESC, event_id""",
    "missing_spend_count": """
        SELECT COUNT(*) AS missing_spend_count FROM silver_marketing_spend_clean WHERE spend IS NULL""",
    "spend_without_bookings": """
        SELECT * FROM gold_cpb_by_channel
        WHERE total_spend > 0 AND total_bookings = 0
        ORDER BY report_date, channel""",
}
