"""DuckDB reference queries for the final output of the streaming jobs in ``search``."""

from reviewrank.plans.bm25_sql import postings_cte
from reviewrank.plans.profiles_sql import PROFILE_CTES

TERM_INDEX = f"""
WITH {PROFILE_CTES}, {postings_cte()}
SELECT offering_id, term, tf, count(*) OVER (PARTITION BY term) AS df FROM postings"""
