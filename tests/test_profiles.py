"""Test ordered profile assembly, reuse of complete profiles and incremental refresh."""

import pytest
from pyspark.sql import functions as F

from reviewrank.operators.cleaning import Cleaner
from reviewrank.operators.profiles import (
    IDS_PER_PART,
    ProfileTable,
    assemble_profiles,
    build_profile_parts,
)
from reviewrank.plans.profiles import (
    build_place_profiles,
    expire_old_reviews,
    export_profile_pieces,
    materialize_profiles,
    place_profile_parts,
    refresh_profiles,
)
from reviewrank.schemas import ASPECTS
from reviewrank.sources.store import Store
from tests.corpora import WORKED_TEXTS
from tests.support import (
    as_rows,
    assert_same_rows,
    make_review,
    stars,
    utc,
    write_tables,
)


def collect_profile_texts(profiles_df) -> dict[int, str]:
    return dict(profiles_df.select("offering_id", "text").collect())


def test_skewed_place_is_built_in_bounded_parts_and_assembled_in_order(spark):
    ids = range(-IDS_PER_PART, 2 * IDS_PER_PART + 5)
    reviews_df = (
        spark.range(ids.start, ids.stop)
        .repartition(4)
        .selectExpr("id AS review_id", "1L AS offering_id", "string(id) AS text")
        .withColumns(dict.fromkeys(ASPECTS, F.lit(3.0)))
    )
    parts_df = build_profile_parts(reviews_df)
    assert parts_df.agg(F.max(F.size("passages"))).first()[0] == IDS_PER_PART
    assert_same_rows(
        assemble_profiles(parts_df),
        [(1, len(ids), *[3.0] * 7, " ".join(map(str, ids)))],
    )


def test_reuses_complete_profiles_and_rebuilds_partial_writes(
    spark, worked_example, no_rows, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/profiles/00000001-full/rows")
    assert (
        collect_profile_texts(
            materialize_profiles(spark, worked_example, str(tmp_path))
        )
        == WORKED_TEXTS
    )
    assert (
        collect_profile_texts(materialize_profiles(spark, no_rows, str(tmp_path)))
        == WORKED_TEXTS
    )


def test_refresh_rewrites_only_affected_ranges_and_is_idempotent(
    spark, tmp_path, set_limits
):
    set_limits(rangeBytes=12_000)
    old_reviews = [
        make_review(n * IDS_PER_PART // 4, n % 5, "pool") for n in range(2000)
    ]
    new_review = make_review(10**9, 3, "spa", posted_at=utc(2024, 1, 1))
    data_dir = write_tables(tmp_path, reviews=[*old_reviews, new_review])
    table = ProfileTable(spark, f"{tmp_path}/profiles")
    initial_rows = as_rows(refresh_profiles(spark, data_dir, data_dir))
    ranges = table.ranges()
    versions = [range_dir[:8] for _, range_dir in sorted(ranges.items())]
    assert versions == sorted(versions) and versions[1] < versions[-1]

    assert_same_rows(refresh_profiles(spark, data_dir, data_dir), initial_rows)
    assert table.ranges() == ranges


def test_oversized_profile_raises_with_place_id_but_is_available_in_parts(
    spark, tmp_path, set_limits
):
    reviews = [
        make_review(n * IDS_PER_PART, 7, text)
        for n, text in enumerate(["pool", "", "warm spa"])
    ]
    data_dir = write_tables(tmp_path, reviews=[*reviews, make_review(1, 8, "bar")])
    parts = sorted(
        as_rows(place_profile_parts(spark, data_dir).filter("offering_id = 7"))
    )
    full_text = collect_profile_texts(materialize_profiles(spark, data_dir))[7]
    assert (
        len(parts) == 3
        and " ".join(part[-1] for part in parts if part[-1]) == full_text
    )
    set_limits(profileBytes=12)
    with pytest.raises(ValueError, match="Place 7 has 13 bytes"):
        materialize_profiles(spark, data_dir)


def test_expiry_cleans_only_expired_reviews_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    before_cutoff = utc(2019, 12, 31, 23, 59)
    expired = [
        make_review(1, 1, "pool spa", stars(1e17), before_cutoff),
        make_review(2, 3, "bar", posted_at=before_cutoff),
    ]
    data_dir = write_tables(
        tmp_path,
        reviews=[*expired, make_review(3, 1, "pool"), make_review(4, 2, "spa")],
    )
    expire_old_reviews(spark, data_dir, data_dir, before="2000-01-01")

    original_lemmas, cleaned_ids = Cleaner.lemmas, []

    def spy_lemmas(cleaner, texts):
        cleaned_ids.extend(row.review_id for row in texts.collect())
        return original_lemmas(cleaner, texts)

    monkeypatch.setattr(Cleaner, "lemmas", spy_lemmas)
    expected = [
        (1, 1, 1, 1, 1, 1, 3.0),
        (2, 0, 1, 1, 1, 1, 3.0),
        (3, 1, 0, 0, 0, 0, None),
    ]
    for _ in range(2):
        places = as_rows(expire_old_reviews(spark, data_dir, data_dir))
        assert_same_rows([row[:7] for row in places], expected)
    assert sorted(cleaned_ids) == [1, 2]
    assert Store(spark, f"{data_dir}/retained_index").read("totals").first()[:4] == (
        2,
        2,
        2,
        2,
    )
