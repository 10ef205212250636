"""DuckDB reference queries for the final output of the streaming jobs in ``measurements``."""

DAILY_MODEL_ERRORS = """
SELECT model_name, make_timestamp(epoch_us(finished_at))::DATE AS finished_on,
       count(*) FILTER (NOT isnan(mse)) AS n, count(*) - n AS n_failed,
       avg(mse) FILTER (NOT isnan(mse)) AS mean_mse
FROM (SELECT DISTINCT * FROM metric_updates) GROUP BY 1, 2"""
