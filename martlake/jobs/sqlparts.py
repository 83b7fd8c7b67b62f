"""DuckDB spellings of the parsing rules, shared by the check SQL constants."""

# DATE from exact yyyy-MM-dd text naming a real day, else NULL
def iso_date_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)")


# TIMESTAMP from exact yyyy-MM-dd HH:mm:ss[.f{1,6}] text naming a real time, else NULL
def iso_timestamp_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, "
            f"'\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
            f"THEN TRY_CAST({col} AS TIMESTAMP) END)")


# Clean clickstream rows: an id, a customer and a parsed time
CLEAN_EVENTS_SQL = f"""
SELECT event_id, customer_id, {iso_timestamp_sql('event_timestamp')} AS event_timestamp,
       page_url, device_type
FROM web_events
WHERE event_id IS NOT NULL AND customer_id IS NOT NULL
  AND {iso_timestamp_sql('event_timestamp')} IS NOT NULL
"""

# Outer white space removed, then each letter run capitalised
def city_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({stripped}, '\\P{{L}}*\\p{{L}}*'), "
            f"lambda p: regexp_extract(p, '^\\P{{L}}*') || upper(left(regexp_extract(p, '\\p{{L}}*$'), 1))"
            f" || lower(substr(regexp_extract(p, '\\p{{L}}*$'), 2))), '') END)")
