"""DuckDB SQL stating what the loading and export jobs return."""

RAW_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["users", "user_events", "purchases", "exposures", "churn_flags"]
)

CSV_ROUNDTRIP_SQL = "SELECT user_id, signup_date, region, plan_at_signup, acq_channel FROM users"
