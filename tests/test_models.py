"""Quality laws of the learned models on the sf0.01 tables."""

import numpy as np
import pytest

from hubtide.plans import models


@pytest.fixture(scope="module")
def events(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/hub_events.parquet")


def test_clusters_are_a_kmeans_fixed_point(events):
    out = models.actor_activity_clusters(events).collect()
    feats = {r.actor_id: [r[c] for c in models.CLUSTER_FEATURES]
             for r in models.cluster_features(events).collect()}
    x = np.array([feats[r.actor_id] for r in out])
    lab = np.array([r.cluster for r in out])
    assert sorted(set(lab)) == list(range(6))
    centres = np.array([x[lab == i].mean(axis=0) for i in range(6)])
    dist = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
    own = dist[np.arange(len(x)), lab]
    assert (own <= dist.min(axis=1) + 1e-9).all()
    assert np.allclose(own, [r.distance for r in out], rtol=1e-6, atol=1e-12)


def test_bot_scores_out_of_fold(spark, events, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/actor_labels.parquet")
    scores = models.bot_scores(events, labels).cache()
    assert models.out_of_fold_auc(scores) >= 0.9
    assert scores.count() == events.select("actor.id").where("id is not null").distinct().count()
    hot = scores.where("actor_id = 41000000001").first()
    assert hot.predicted_bot


def test_forecast_has_horizon(spark, events, data_root):
    hist = spark.read.parquet(f"{data_root}/sf0.01/activity_history.parquet")
    out = models.daily_volume_forecast(events, hist).collect()
    assert len(out) == 7 and all(r.lower <= r.forecast <= r.upper for r in out)
