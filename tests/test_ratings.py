"""Test parsing and validation of ratings literals. The malformed inputs are synthetic."""

import random

from pyspark.sql import functions as F

from reviewrank.operators.reviews import (
    get_valid_reviews,
    get_rejected_reviews,
    with_stars,
    with_verdict,
)
from reviewrank.plans.reviews import prepare_reviews
from reviewrank.schemas import ASPECTS
from reviewrank.sources.store import Store
from tests.support import assert_same_rows, make_df, stars

WELL_FORMED = {
    "{}": {},
    " {\n} \t": {},
    "{'a': 5.0, \"b\": 4}": {"a": 5.0, "b": 4.0},
    "{'a':None,\r\n'b' : null}": {"a": None, "b": None},
    "{'a': -0.5e1, 'A': 1E+1, 'a ': 0}": {"a": -5.0, "A": 10.0, "a ": 0.0},
    "{'': 1}": {"": 1.0},
    '{"it\'s": 1, \'say "b": 2, {None}\': 3}': {"it's": 1.0, 'say "b": 2, {None}': 3.0},
}

MALFORMED = [
    None,
    "",
    "junk",
    "[1, 2]",
    "{'a': 1",
    "{'a': 1,}",
    "{,}",
    "{'a': 1 'b': 2}",
    "{'a': 1} x",
    "{'a': 1}{'b': 2}",
    "{'a': 1, \"a\": 2}",
    "{u'a': 1}",
    "{a: 1}",
    "{'a\": 1}",
    "{'a': '5'}",
    "{'a': nan}",
    "{'a': 01}",
    "{'a': 1.}",
    "{'a': +1}",
    "{'a': {'b': 1}}",
    "{'a\\n': 1}",
    "{'a\t': 1}",
    "{'a':\u00a01}",
    "{'a': len('code')}",
]


def make_ratings_df(spark, literals):
    return make_df(spark, list(enumerate(literals)), "review_id bigint, ratings string")


def test_parses_valid_literals_and_returns_null_for_malformed(spark):
    parsed = with_stars(make_ratings_df(spark, [*WELL_FORMED, *MALFORMED])).collect()
    assert {row.ratings: row.stars for row in parsed} == WELL_FORMED | dict.fromkeys(
        MALFORMED
    )


def test_parses_very_long_literal(spark):
    literal = repr({f"aspect {i}": i for i in range(20_000)})
    assert (
        with_stars(make_ratings_df(spark, [literal])).select(F.size("stars")).first()[0]
        == 20_000
    )


def test_single_pass_filter_matches_full_parser(spark):
    rng = random.Random(1)

    def make_fuzzed_literal() -> str:
        keys = (
            rng.sample(ASPECTS, 7) if rng.random() < 0.7 else rng.choices(ASPECTS, k=7)
        )
        text = repr([(key, rng.choice([1, 2.5, None, -1])) for key in keys])
        text = "{" + text[2:-2].replace("), (", ",").replace("', ", "': ") + "}"
        position = rng.randrange(len(text) + 1)
        insertion = rng.choice(["", " ", ",", '"', "'", "}", "0"])
        return text[:position] + insertion + text[position + rng.randint(0, 1) :]

    edge_cases = [
        stars(3).replace("}", suffix) for suffix in (",}", ", }", "}}", " } ")
    ]
    reviews_df = make_ratings_df(
        spark, [make_fuzzed_literal() for _ in range(4000)] + edge_cases + MALFORMED
    )
    valid_df = with_verdict(reviews_df).filter("verdict = 'kept'")
    expected = valid_df.select(
        "review_id", *(F.col("stars")[aspect] for aspect in ASPECTS)
    ).collect()
    assert len(expected) > 200
    assert_same_rows(get_valid_reviews(reviews_df), expected)
    assert get_rejected_reviews(reviews_df).count() == reviews_df.count() - len(
        expected
    )


def test_required_aspects_are_configurable(spark):
    reviews_df = make_ratings_df(
        spark, ["{'bathrooms': 1, 'rooms': 2}", "{'rooms': 2}", stars(3)]
    )
    assert_same_rows(
        get_valid_reviews(reviews_df, ["rooms", "bathrooms"]), [(0, 2.0, 1.0)]
    )


def test_rejected_reviews_are_quarantined_with_a_reason(spark, odd_rows, tmp_path):
    prepare_reviews(spark, odd_rows, str(tmp_path))
    quarantine_df = Store(spark, f"{tmp_path}/prepared").read("quarantine")
    assert dict(quarantine_df.select("review_id", "verdict").collect()) == {
        22: "missing_aspect",
        23: "extra_aspect",
        24: "malformed",
        25: "malformed",
        26: "missing_aspect",
    }
