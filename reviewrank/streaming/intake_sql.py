"""DuckDB reference queries for the final output of the streaming jobs in ``intake``."""

from reviewrank.plans.reviews_sql import VALID_REVIEW_CTES

REVIEW_VERDICTS = (
    f"WITH {VALID_REVIEW_CTES} SELECT review_id, offering_id, verdict FROM judged"
)

MONTHLY_RATINGS = f"""
WITH {VALID_REVIEW_CTES}
SELECT offering_id, date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month_start,
       count(*) AS n_reviews, avg(overall) AS overall
FROM placed WHERE posted_at IS NOT NULL GROUP BY 1, 2"""
