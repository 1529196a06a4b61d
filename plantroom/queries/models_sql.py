"""The one result of `plantroom.queries.models` that has a closed form, in DuckDB's SQL."""

POWER_TEMPERATURE_FIT = """
    WITH points AS (
        SELECT asset_id, temperature AS x, power_consumption AS y FROM iot_telemetry
        WHERE operating_mode = 'running' AND y IS NOT NULL AND x BETWEEN -40 AND 60
    ),
    lines AS (
        SELECT asset_id, count(*) AS reading_count, covar_pop(x, y) / var_pop(x) AS slope,
               avg(y) - slope * avg(x) AS intercept
        FROM points GROUP BY asset_id HAVING count(*) >= 10 AND min(x) < max(x)
    )
    SELECT lines.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
    FROM lines JOIN points USING (asset_id) GROUP BY ALL
"""
