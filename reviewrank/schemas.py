"""Column names and table schemas shared by all jobs."""

# The aspects that a complete review rates, in column order.
ASPECTS = (
    "service",
    "cleanliness",
    "overall",
    "value",
    "location",
    "sleep_quality",
    "rooms",
)

# Recommender names used in the results table; "em1" is TF-IDF cosine similarity.
MODELS = ("bm25", "em1")

ERROR_SUFFIX = "_mse"

TABLE_SCHEMAS = {
    "reviews": (
        "review_id bigint, offering_id bigint, ratings string, title string, text string, "
        "posted_at timestamp"
    ),
    "review_files": "file_id bigint, csv_text string",
    "review_dump": "piece_id bigint, csv_text string",
    "eval_queries": "row_id bigint, offering_id bigint, text string",
    "prior_results": "row_id bigint, offering_id bigint, bm25_mse double, em1_mse double",
    "metric_updates": (
        "update_id bigint, row_id bigint, offering_id bigint, model_name string, mse double, "
        "finished_at timestamp"
    ),
    "stop_words": "word string",
    "noun_lexicon": "word string",
    "noun_exceptions": "form string, lemma string",
}


def error_column(model: str) -> str:
    """Return the name of the results table column that holds a model's rating errors."""
    return model + ERROR_SUFFIX
