"""Pseudonymize PII with realistic surrogates derived from a secret key.

Only built-in DataFrame functions are used.
"""

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm import pii_names, pii_patterns, pii_surrogates
from reviewrank.llm.corpus import (
    document_key,
    join_groups,
    join_document_results,
    replace_text,
)
from reviewrank.operators.joins import repartition_if_small
from reviewrank.sources.scratch import stage, stage_and_aggregate, stage_result

# Only IPv4 surrogates cannot grow longer, so they can run out. Give up after this many attempts.
_MAX_ATTEMPTS = 200


def replace_pii(
    docs: DataFrame, secret_key: str, count_as: str | None = None
) -> DataFrame:
    """Return all rows, with each PII mention in ``text`` replaced by its entity's surrogate.

    Entities are names, email and IP addresses, phone, card, bank and social security numbers, and
    secrets. A surrogate preserves the entity type, format and check digits, plus gender and script
    for names. The mapping is one-to-one across the corpus, regardless of how an entity is spelled,
    and no surrogate equals a real entity. ``pii_names`` determines which words are names.
    The result is deterministic for a given key and corpus.

    Keep the key secret, along with Spark's query plan logs, which contain a digest of it. Texts
    without mentions (including null and empty ones) and all other columns are unchanged, except
    that ``n_chars`` is updated for modified texts. Texts are never truncated. Duplicate rows are
    kept and get the same replacements, null and duplicate ids are supported, and empty input
    returns no rows. ``count_as`` names an optional output column for the number of replacements.
    """
    mentions = stage_result(docs.sparkSession, lambda: find_mentions(docs))
    surrogates = stage(assign_surrogates(mentions, secret_key))
    replacement = pii_surrogates.format_surrogate(
        F.col("entity.kind"), F.col("surface"), F.col("surrogate")
    )
    edit = F.struct("place", F.concat("label", replacement).alias("text"))
    mentions_by_doc = join_groups(mentions, surrogates, "entity", "doc").groupBy("doc")
    docs_with_edits = join_document_results(
        docs, mentions_by_doc.agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )
    if count_as:
        n_replaced = F.coalesce(F.array_size("edits"), F.lit(0))
        docs_with_edits = docs_with_edits.withColumn(
            "row", F.col("row").withField(count_as, n_replaced)
        )
    text = F.col("row.text")
    return replace_text(
        docs_with_edits, F.when(F.isnull("edits"), text).otherwise(_apply_edits(text))
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return ``(doc, place, entity, label, surface)`` for each PII mention.

    ``place`` is the mention's index among all candidates in its document.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"), "doc_id")
    candidates = stage(_extract_candidates(texts))
    formatted = candidates.filter("format IS NOT NULL").select(
        "doc", "place", "format.*"
    )
    names = pii_names.find_names(
        candidates.filter("format IS NULL").drop("format"), texts
    )
    mentions = formatted.unionByName(names.withColumn("label", F.lit("")))
    value = pii_surrogates.canonicalize(F.col("kind"), F.col("label"), F.col("surface"))
    return mentions.withColumn("entity", F.struct("kind", value.alias("value"))).drop(
        "kind"
    )


def assign_surrogates(mentions: DataFrame, secret_key: str) -> DataFrame:
    """Return ``(entity, n_rows, surrogate)`` with a collision-free surrogate for each entity.

    Each attempt derives a candidate from the key for every unassigned entity. A candidate is
    rejected if it equals a real value, is already assigned, or was also generated for an entity
    that sorts earlier. Entities with a rejected candidate are retried.
    """
    entities = stage(mentions.groupBy("entity").agg(F.expr("count(*) AS n_rows")))
    kind = F.col("entity.kind")
    value = F.col("entity.value")
    pending = entities
    reserved = entities.select(value.alias("surrogate"))
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        attempt_key = sha256(f"{attempt} {secret_key}".encode()).hexdigest()
        seed = F.sha2(F.concat_ws(" ", F.lit(attempt_key), kind, value), 256)
        surrogate = pii_surrogates.generate_surrogate(
            kind, value, F.col("seed"), attempt
        )
        candidates = stage(
            pending.withColumn("seed", seed).withColumn("surrogate", surrogate)
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.expr("min(entity) AS entity")
        )
        accepted = deduplicated.join(reserved, "surrogate", "anti")
        result, stats = stage_and_aggregate(
            pending.join(accepted, "entity", "left"),
            "count_if(surrogate IS NULL) AS n_failed",
        )
        assigned.append(result.filter("surrogate IS NOT NULL"))
        if not stats.n_failed:
            return reduce(DataFrame.union, assigned)
        pending = result.filter("surrogate IS NULL").drop("surrogate")
        reserved = reserved.union(assigned[-1].select("surrogate"))
    raise ValueError(
        "The corpus holds too many IPv4 addresses to give each an unused one"
    )


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per formatted value or capitalized word in texts that may contain PII."""
    pattern = pii_patterns.CANDIDATE
    matches = F.col("found")
    gaps = F.col("gaps")

    def with_context(surface: Column, idx: Column) -> Column:
        preceding = (
            F.get(matches, idx - 2),
            F.get(gaps, idx - 1),
            F.get(matches, idx - 1),
            gaps[idx],
        )
        return F.struct(
            idx.alias("place"),
            F.right(
                F.concat_ws("", *preceding), F.lit(pii_patterns.CONTEXT_CHARS)
            ).alias("lead_up"),
            F.get(matches, idx - 1).alias("previous"),
            F.right(gaps[idx], F.lit(pii_patterns.CONTEXT_CHARS)).alias("before"),
            surface.alias("surface"),
            F.left(gaps[idx + 1], F.lit(pii_patterns.CONTEXT_CHARS)).alias("after"),
            F.get(matches, idx + 1).alias("following"),
        )

    context_cols = "lead_up", "previous", "before", "after", "following"
    left_context, previous, before, after, following, surface = map(
        F.col, (*context_cols, "surface")
    )
    features = pii_patterns.extract_context_features(left_context, before, after) | {
        "format": pii_patterns.parse_formatted_value(surface),
        "joins_previous": pii_patterns.may_form_one_name(previous, before, surface),
        "joins_next": pii_patterns.may_form_one_name(surface, after, following),
    }
    matches_expr = F.regexp_extract_all("text", F.lit(pattern), 0)
    return (
        texts.filter(pii_patterns.may_have_mentions(F.col("text")))
        .select(
            document_key(),
            matches_expr.alias("found"),
            F.split("text", pattern).alias("gaps"),
        )
        .select("doc", F.inline(F.transform(matches, with_context)))
        .withColumns(features)
        .drop(*context_cols)
    )


def _apply_edits(text: Column) -> Column:
    """Apply the sorted ``edits`` to a text, replacing the candidate at each edit's ``place``."""
    n_skipped = "edit.place - coalesce(get(edits, at - 1).place, -1) - 1"
    padded = f"array_append(array_repeat(string(NULL), {n_skipped}), edit.text)"
    replacements = F.expr(f"flatten(transform(edits, (edit, at) -> {padded}))")
    matches = F.regexp_extract_all(text, F.lit(pii_patterns.CANDIDATE), 0)
    merged = F.zip_with(replacements, matches, lambda new, old: F.coalesce(new, old))
    gaps = F.split(text, pii_patterns.CANDIDATE)
    return F.array_join(
        F.zip_with(gaps, merged, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
