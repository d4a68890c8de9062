"""Test that calibrated sampling probabilities and the resulting sample match the target marginals."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, get, lit, pmod, when

from tallyhouse.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support.compare import assert_rows

COLUMNS = (
    "doc_id long, text string, source string, lang string, topic string, n_tokens long"
)


@pytest.fixture(scope="module")
def corpus(spark):
    def hash_choice(salt, *values):
        return get(array(*map(lit, values)), pmod(F.hash("id", lit(salt)), len(values)))

    source = hash_choice(1, "web", "web", "web", "books", "news", None)
    lang = when(source == "web", hash_choice(2, "en", "en", "en", "de")).otherwise(
        hash_choice(2, "en", "de")
    )
    topic = hash_choice(3, "art", "art", "law")
    n_tokens = hash_choice(4, 10, 50, 300)
    docs = spark.range(30_000).select("id", lit("text"), source, lang, topic, n_tokens)
    return docs.toDF("doc_id", "text", *mixing.DIMENSIONS, "n_tokens")


def compute_token_shares(rows, dimension, weight_col):
    """Return the weighted token count for each dimension value as a fraction of all tokens."""
    total_tokens = sum(row.n_tokens for row in rows)
    shares = Counter()
    for row in rows:
        shares[row[dimension]] += row.n_tokens * row[weight_col] / total_tokens
    return dict(shares)


def test_expected_and_sampled_token_shares_match_targets(corpus):
    targets = {
        "source": {"web": 0.3, "books": 0.4, None: 0.3},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"art": 0.55, "law": 0.45},
    }
    rows = mixing.sample_mix(
        corpus, mixing.fit_mix(corpus, targets, keep_share=0.35)
    ).collect()
    assert max(row.probability for row in rows) == 1
    for dimension, weights in targets.items():
        expected_shares = compute_token_shares(rows, dimension, "probability")
        target_shares = {
            value: 0.35 * weights.get(value, 0) for value in expected_shares
        }
        assert expected_shares == pytest.approx(target_shares, abs=1e-7)
        assert compute_token_shares(rows, dimension, "sampled") == pytest.approx(
            target_shares, abs=0.01
        )


def test_source_smaller_than_its_target_is_fully_sampled(corpus):
    mix = mixing.fit_mix(
        corpus, {"source": {"web": 1, "books": 9}}, dimensions=["source"]
    )
    rows = mixing.sample_mix(corpus, mix).collect()
    assert all(row.sampled for row in rows if row.source == "books")
    assert sum(
        compute_token_shares(rows, "source", "probability").values()
    ) == pytest.approx(0.5)


def test_values_beyond_summary_cell_limit_meet_their_targets(corpus):
    mix = mixing.fit_mix(corpus, dimensions=["source"], flatten=0, summary_cells=2)
    shares = compute_token_shares(
        mixing.sample_mix(corpus, mix).collect(), "source", "probability"
    )
    assert shares == pytest.approx(dict.fromkeys(["web", "books", "news", None], 0.125))


def test_meets_targets_with_skewed_high_cardinality_sources(corpus):
    site = concat(lit("site"), pmod(F.hash("doc_id"), lit(2000)))
    docs = corpus.withColumn(
        "source", when(col("source") == "web", "web").otherwise(site)
    )
    mix = mixing.fit_mix(docs, keep_share=0.05)
    rows = mixing.sample_mix(docs, mix).withColumn("one", lit(1)).collect()
    assert len({row.source for row in rows}) > 1900 and mix.miss <= mixing.TOLERANCE
    for dimension in mixing.DIMENSIONS:
        weights = {
            value: share**0.5
            for value, share in compute_token_shares(rows, dimension, "one").items()
        }
        target_shares = {
            value: 0.05 * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert compute_token_shares(rows, dimension, "probability") == pytest.approx(
            target_shares, rel=1e-3
        )


def test_keep_share_of_zero_or_one_samples_no_rows_or_all_rows(corpus):
    for keep_share in (0, 1):
        result = mixing.sample_mix(
            corpus, mixing.fit_mix(corpus, keep_share=keep_share)
        )
        assert_rows(result.select("sampled").distinct(), [(bool(keep_share),)])


def test_raking_preserves_odds_ratio():
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    probs, residual = mixing.rake(
        np.array([60.0, 10, 10, 20]), levels, [np.array([10.0, 10])] * 2
    )
    assert residual < 1e-8 and probs[0] * probs[3] == pytest.approx(probs[1] * probs[2])


def test_warns_on_conflicting_targets(spark):
    rows = [(1, "a", "web", "en", "art", 100), (2, "b", "books", "de", "art", 100)]
    targets = {"source": {"web": 4, "books": 1}, "lang": {"en": 1, "de": 4}}
    with pytest.warns(UserWarning, match="conflict"):
        mixing.fit_mix(spark.createDataFrame(rows, COLUMNS), targets)


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None,) * 6, *[(1, "a", "web", "en", "art", 5)] * 2]
    clashing_columns = dict.fromkeys(
        ["probability", "sampled", "cell", "weight"], lit("clash")
    )
    docs = spark.createDataFrame(rows, COLUMNS).withColumns(clashing_columns)
    null_row, first, second = mixing.sample_mix(docs, mixing.fit_mix(docs)).collect()
    assert (
        first == second and first.probability == 0.5 and 0 <= null_row.probability <= 1
    )
    assert_rows(mixing.sample_mix(docs.limit(0), mixing.fit_mix(docs.limit(0))), [])


def test_word_profile_adds_token_count_and_topic(spark):
    texts = ["Volcano ash volcano", "lava " * 300_000 + "VOLCANO", *EDGE_CASE_TEXTS]
    rows = mixing.with_word_profile(
        create_documents_df(spark, enumerate(texts), "topic"), 1000
    ).collect()
    assert [row.n_tokens for row in rows] == [3, 300_001, 0, 0, 0, 1, 4]
    assert rows[0].topic == rows[1].topic != rows[2].topic == "topic0"


def test_source_mix_query_flattens_all_marginals(spark, samples):
    result = queries.source_mix(spark, str(samples / "sf0.01"))
    rows = result.withColumn("one", lit(1)).collect()
    for dimension in mixing.DIMENSIONS:
        weights = {
            value: share**0.5
            for value, share in compute_token_shares(rows, dimension, "one").items()
        }
        target_shares = {
            value: 0.5 * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert compute_token_shares(rows, dimension, "probability") == pytest.approx(
            target_shares, abs=1e-6
        )
