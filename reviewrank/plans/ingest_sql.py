"""DuckDB SQL for the jobs in ``ingest``."""

EXPORTED_REVIEWS = """
SELECT review_id, offering_id, nullif(ratings, '') AS ratings, nullif(title, '') AS title,
       nullif(text, '') AS text
FROM reviews"""
