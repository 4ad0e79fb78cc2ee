"""Test that models outperform naive baselines on held-out data and handle edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from clickhub.plans.models.suggestions import item_recommendations
from clickhub.plans.models.training import TRAINING_END
from tests.support import (
    Dataset,
    assert_same_rows,
    to_access_log_rows,
    make_log_line,
    values,
    drop_columns,
    write_tables,
)

VISITOR_FEATURES = ["visits", "pageviews", "total_seconds", "conversions"]
MODELS = [
    "robot_visitor_classifier",
    "visit_conversion_model",
    "next_page_prediction",
    "item_recommendations",
    "visitor_segments",
    "hourly_visits_forecast",
]


@pytest.fixture(scope="module")
def shop(large_sample):
    large_sample.start(*MODELS)
    return large_sample


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    """Build a dataset with one label, one outcome, two training items and fewer visitors than segments."""
    test_offset = 4 * 86_400
    views = [
        ("a", 0, 1),
        ("a", 1, 2),
        ("b", 0, 1),
        ("b", test_offset, 3),
        ("b", test_offset + 1, 1),
    ]
    lines = to_access_log_rows(
        [make_log_line(guid, offset, f"/item/{item}") for guid, offset, item in views]
    )
    tables = {"access_log": lines, "visitor_labels": [{"guid": "a", "is_robot": False}]}
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("tiny"), tables))


@pytest.fixture(scope="module", params=["shop", "odd", "tiny"])
def dataset(request):
    selected_dataset = request.getfixturevalue(request.param)
    selected_dataset.start(*MODELS)
    return selected_dataset


def area_under_roc(scores_pdf: pd.DataFrame, label_col: str) -> float:
    ranks = scores_pdf.score.rank()
    is_positive = scores_pdf[label_col].astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def held_out(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).query("split_name == 'test'")


def split_transitions_by_period(dataset):
    views = dataset.expected("browsed_views", "seq, intime, page, next_page")
    transitions = [row for row in views if row["next_page"] is not None]
    train_counts = Counter(
        row["next_page"] for row in transitions if row["intime"] < str(TRAINING_END)
    )
    return train_counts, [
        row for row in transitions if row["intime"] >= str(TRAINING_END)
    ]


def split_items_by_period(dataset):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for view in dataset.expected("timed_requests", "guid, ts, page"):
        if (
            view["page"].startswith("/item/")
            and view["page"].removeprefix("/item/").isdigit()
        ):
            (train_items if view["ts"] < TRAINING_END else test_items)[
                view["guid"]
            ].add(view["page"])
    return train_items, test_items


def get_recommendations(dataset):
    recommendations = defaultdict(list)
    for guid, *entry in values(dataset.result("item_recommendations")):
        recommendations[guid].append(entry)
    return recommendations


def test_robot_classifier_scores_every_visitor(dataset):
    labels = dict(values(dataset.rows("visitor_labels")))
    guids = {row["guid"] for row in dataset.expected("visit_summaries", "guid")}
    predictions = dataset.result("robot_visitor_classifier")
    assert values(predictions, "guid", "is_robot") == sorted(
        (guid, labels.get(guid)) for guid in guids
    )
    for row in predictions:
        split = "test" if row["guid"].endswith(tuple("0123")) else "train"
        assert row["split_name"] == (split if row["guid"] in labels else "unlabelled")
        assert 0 <= row["score"] <= 1


def test_robot_classifier_meets_auc_threshold(shop):
    assert (
        area_under_roc(held_out(shop.result("robot_visitor_classifier")), "is_robot")
        >= 0.9
    )


def test_conversion_model_scores_every_visit(dataset):
    predictions = dataset.result("visit_conversion_model")
    columns = ("guid", "intime", "converted")
    assert values(predictions, *columns) == values(
        dataset.expected("visit_facts", ", ".join(columns))
    )
    for row in predictions:
        assert row["split_name"] == (
            "train" if row["intime"] < str(TRAINING_END) else "test"
        )
        assert 0 <= row["score"] <= 1


def test_conversion_model_meets_auc_and_calibration_thresholds(shop):
    visits_pdf = held_out(shop.result("visit_conversion_model"))
    assert area_under_roc(visits_pdf, "converted") >= 0.7
    assert 0.5 <= visits_pdf.score.mean() / visits_pdf.converted.mean() <= 2


def test_predicts_distinct_known_pages_for_every_held_out_transition(dataset):
    train_counts, test_transitions = split_transitions_by_period(dataset)
    predictions = dataset.result("next_page_prediction")
    expected_transitions = values(test_transitions, "seq", "page", "next_page")
    assert values(predictions, "seq", "from_page", "next_page") == expected_transitions
    expected_count = min(3, len(train_counts))
    for predicted_pages in set(values(predictions, "guess_1", "guess_2", "guess_3")):
        assert (
            len(set(predicted_pages[:expected_count]) & train_counts.keys())
            == expected_count
        )
        assert set(predicted_pages[expected_count:]) <= {None}


def test_next_page_predictions_outperform_popularity_baseline(shop):
    train_counts, test_transitions = split_transitions_by_period(shop)
    top_pages = dict(train_counts.most_common(3))
    rows = values(
        shop.result("next_page_prediction"),
        "next_page",
        "guess_1",
        "guess_2",
        "guess_3",
    )
    hits = sum(page in predicted_pages for page, *predicted_pages in rows)
    assert hits >= 1.1 * sum(row["next_page"] in top_pages for row in test_transitions)


def test_recommendations_are_complete_unseen_and_sorted_by_score(dataset):
    train_items, _ = split_items_by_period(dataset)
    catalogue = set().union(*train_items.values())
    recommendations = get_recommendations(dataset)
    assert recommendations.keys() <= train_items.keys()
    for guid, viewed_items in train_items.items():
        expected_count = min(10, len(catalogue) - len(viewed_items))
        ranks, items, scores = (
            zip(*recommendations[guid]) if recommendations[guid] else ((), (), ())
        )
        assert ranks == tuple(range(1, expected_count + 1))
        assert len(
            set(items) & catalogue
        ) == expected_count and viewed_items.isdisjoint(items)
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_outperform_popularity_baseline(shop):
    train_items, test_items = split_items_by_period(shop)
    popularity = Counter(item for items in train_items.values() for item in items)
    ranked_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    recommendations = get_recommendations(shop)
    hits = baseline_hits = 0
    for guid in train_items.keys() & test_items.keys():
        hits += any(item in test_items[guid] for _, item, _ in recommendations[guid])
        unseen_items = [
            item
            for item in ranked_items[: len(train_items[guid]) + 10]
            if item not in train_items[guid]
        ]
        baseline_hits += not test_items[guid].isdisjoint(unseen_items[:10])
    assert hits >= 1.1 * baseline_hits


def test_recommendations_are_independent_of_partition_size(spark, tmp_path):
    views = [
        (f"v{n}", offset, (n + offset * offset) % 90)
        for n in range(200)
        for offset in range(3)
    ]
    views += [("robot", offset, offset) for offset in range(70)]
    lines = to_access_log_rows(
        [make_log_line(guid, offset, f"/item/{item}") for guid, offset, item in views]
    )
    data_dir = write_tables(tmp_path, {"access_log": lines})
    session = spark.newSession()
    session.conf.set("spark.clickhub.taskRows", "200")
    small_partitions_df = item_recommendations(session, data_dir)
    partition_sizes_df = (
        small_partitions_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(values(partition_sizes_df, "count"))[0] < 400
    assert_same_rows(small_partitions_df, item_recommendations(spark, data_dir))


def standardize_features(visitors_pdf: pd.DataFrame) -> pd.DataFrame:
    log_features = np.log1p(visitors_pdf[VISITOR_FEATURES])
    return ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)


def test_visitors_are_assigned_to_nearest_centroid(dataset):
    rows = dataset.result("visitor_segments")
    profiles = dataset.expected("visitor_profiles")
    assert values(rows, "guid", *VISITOR_FEATURES) == values(
        profiles, "guid", *VISITOR_FEATURES
    )
    visitors_pdf = pd.DataFrame(rows)
    assert visitors_pdf.segment.between(0, 4).all()
    assert visitors_pdf.groupby(VISITOR_FEATURES).segment.nunique().max() == 1
    features = standardize_features(visitors_pdf)
    segments = features.groupby(visitors_pdf.segment)
    assigned_sq_dist = ((features - segments.transform("mean")) ** 2).sum(axis=1)
    min_sq_dist = np.min(
        [
            ((features - centroid) ** 2).sum(axis=1)
            for centroid in segments.mean().values
        ],
        0,
    )
    assert (assigned_sq_dist <= min_sq_dist + 1e-9).mean() >= 0.95


@pytest.mark.parametrize("tables", ["sample", "shop"])
def test_five_segments_explain_most_of_the_variance(request, tables):
    visitors_pdf = pd.DataFrame(
        request.getfixturevalue(tables).result("visitor_segments")
    )
    features = standardize_features(visitors_pdf)
    squared_errors = (
        features - features.groupby(visitors_pdf.segment).transform("mean")
    ) ** 2
    assert visitors_pdf.segment.nunique() == 5
    assert squared_errors.values.sum() <= 0.35 * (features**2).values.sum()


def test_forecast_outperforms_mean_baseline(shop):
    visits_by_hour = Counter(
        row["intime"][:13] for row in shop.expected("visit_summaries", "intime")
    )
    train_mean = (
        sum(
            n
            for hour, n in visits_by_hour.items()
            if "2024-02-19" <= hour < "2024-03-04"
        )
        / 336
    )
    week_pdf = pd.DataFrame(shop.result("hourly_visits_forecast"))
    assert week_pdf.log_hour.nunique() == 168
    assert list(week_pdf.visits) == [visits_by_hour[hour] for hour in week_pdf.log_hour]
    assert (week_pdf.forecast - week_pdf.visits).abs().mean() <= 0.8 * (
        train_mean - week_pdf.visits
    ).abs().mean()


def test_no_data_leakage_from_test_period(spark, sample, tmp_path):
    test_seqs = {
        row["seq"]
        for row in sample.expected("timed_requests")
        if row["ts"] >= TRAINING_END
    }
    lines = [row for row in sample.rows("access_log") if row["seq"] not in test_seqs]
    tables = {"access_log": lines, "excluded_pages": sample.rows("excluded_pages")}
    train_dataset = Dataset(spark, write_tables(tmp_path, tables))
    for name in ("hourly_visits_forecast", "item_recommendations"):
        assert_same_rows(
            *[
                drop_columns(tables.result(name), "visits")
                for tables in (train_dataset, sample)
            ]
        )
