"""DuckDB CTEs for the deduplicated readings, shared by the other `_sql` modules."""


def nan_to_null_sql(*columns: str) -> str:
    """Return a select list that replaces NaN with null in the given columns.

    Values are compared as strings because DuckDB infers from Parquet statistics that none is NaN.
    """
    return ", ".join(
        f"if({c}::VARCHAR ILIKE '%nan', NULL, {c}) AS {c}" for c in columns
    )


READINGS_CTE = """
distinct_status AS (
    SELECT DISTINCT *, make_timestamp(year, month, day, hour, 0, 0) AS ts,
           make_date(year, month, day) AS date
    FROM station_status
),
readings AS (
    SELECT *, (isodow(date) - 1)::INT AS week_num,
           CASE WHEN predict = 0 AND bikes_available IS NULL THEN -1 ELSE predict END AS flag,
           predict = 0 AND hour > 0 AND bikes_available IS NOT NULL AS labelled,
           first_value(bikes_available IGNORE NULLS) OVER (
               PARTITION BY station_id, date ORDER BY ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
           ) AS opening,
           last_value(bikes_available IGNORE NULLS) OVER (
               PARTITION BY station_id ORDER BY ts ROWS UNBOUNDED PRECEDING
           ) AS filled
    FROM distinct_status
)
"""
