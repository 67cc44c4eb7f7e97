"""Property checks for queries with no single exact result: estimates, generated keys and models.

Each check is named after its query and takes the result rows and the dataset's `Expected`.
"""

import itertools
from collections import Counter

import numpy as np

from feedlake.queries import annotations_sql
from tests.comparing import assert_same_rows
from tests.expected import group, select_fields


def assert_new_keys(rows, expected):
    keys = [row["table_id"] for row in rows]
    assert len(set(keys)) == len(keys)
    max_existing_key = max(
        (row["table_id"] for row in expected.table("landing")), default=0
    )
    assert all(key > max_existing_key for key in keys)


def approx_frequent_phrases(rows, expected):
    articles = expected.sql(annotations_sql.NOUN_PHRASES)
    counts = Counter(phrase for row in articles for phrase in row["phrases"])
    total = counts.total()
    reported = [row["phrase"] for row in rows]
    assert len(set(reported)) == len(reported)
    assert {
        phrase for phrase, count in counts.items() if count >= 0.001 * total
    } <= set(reported)
    for row in rows:
        assert row["n_total"] == total
        assert counts[row["phrase"]] >= 0.0005 * total
        assert abs(row["approx_count"] - counts[row["phrase"]]) <= 0.0002 * total


def emotion_train(rows, expected):
    human_labels = {
        r["table_id"]: r["human_label"]
        for r in expected.sql(annotations_sql.HUMAN_LABELS)
    }
    latest_date = max(
        (row["extraction_date"] for row in expected.table("landing")), default=None
    )

    def assign_split(article):
        label = human_labels.get(article["table_id"])
        split = "test" if article["extraction_date"] == latest_date else "train"
        return select_fields(
            article,
            "table_id",
            human_label=label,
            row_use=split if label else "unlabelled",
        )

    assert_same_rows(
        rows, map(assign_split, expected.populated), ignore=["label", "score"]
    )
    splits = group(rows, lambda row: row["row_use"])
    train_label_counts = Counter(row["human_label"] for row in splits["train"])
    assert all(
        row["label"] in (train_label_counts or ["neutral"]) and 0 <= row["score"] <= 1
        for row in rows
    )
    contents = {row["table_id"]: row["content"] for row in expected.populated}
    for duplicates in group(rows, lambda row: contents[row["table_id"]]).values():
        assert len({(row["label"], row["score"]) for row in duplicates}) == 1

    def beats_baseline(labelled_rows):
        errors = sum(row["label"] != row["human_label"] for row in labelled_rows)
        majority_label = train_label_counts.most_common(1)[0][0]
        return errors <= 0.85 * sum(
            row["human_label"] != majority_label for row in labelled_rows
        )

    if len(splits["train"]) >= 100:
        assert beats_baseline(splits["train"])
    if len(splits["train"]) >= 1_000 and len(splits["test"]) >= 100:
        assert beats_baseline(splits["test"])


def _squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _kmeans_cost(points, n_clusters, seed):
    rng = np.random.default_rng(seed)
    centroids = points[:1]
    for _ in range(n_clusters - 1):
        weights = _squared_distances(points, centroids).min(axis=1) + 1e-300
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    assignments = None
    while not np.array_equal(
        assignments, assignments := _squared_distances(points, centroids).argmin(axis=1)
    ):
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return _squared_distances(points, centroids).min(axis=1).sum()


def theme_clusters(rows, expected):
    encoded = expected.sql(annotations_sql.ARTICLE_VECTORS)
    vectors = {
        row["table_id"]: row["vector"] for row in encoded if any(row["vector"] or ())
    }
    assert_compact_clusters(rows, vectors)


def assert_compact_clusters(rows, vectors):
    assert sorted(row["table_id"] for row in rows) == sorted(vectors)
    if not rows:
        return
    points = np.array([vectors[row["table_id"]] for row in rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    clusters, assignments, sizes = np.unique(
        [row["theme_no"] for row in rows], return_inverse=True, return_counts=True
    )
    assert set(clusters) <= set(range(12))
    assert len(clusters) == min(12, len(np.unique(points.round(6), axis=0)))
    centroids = np.array(
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(clusters))
        ]
    )
    squared_distances = _squared_distances(points, centroids)
    distances = np.array([row["distance"] for row in rows])
    assert np.allclose(
        distances**2, squared_distances[np.arange(len(rows)), assignments], atol=1e-9
    )
    assert [row["n_members"] for row in rows] == list(sizes[assignments])
    assert np.mean(distances**2 <= squared_distances.min(axis=1) + 1e-12) >= 0.95
    best_cost = min(_kmeans_cost(points, 12, seed) for seed in range(10))
    assert (distances**2).sum() <= 1.4 * best_cost + 1e-9
