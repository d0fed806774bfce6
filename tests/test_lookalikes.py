"""Groups of look-alike photos against a comparison of all pairs."""

import random

import numpy as np
from glimmer.plans import jobs


def groups_by_all_pairs(profiles):
    keys, features = sorted(profiles), None
    features = np.array([profiles[k] for k in keys], np.int64)
    group = np.arange(len(keys))
    for i in range(len(keys)):
        difference = features[i] - features
        zero = np.zeros(len(keys), bool)
        for d in (difference, -difference):
            mean = d.sum(axis=1, keepdims=True) // 30
            zero |= ((d - mean) ** 2 // 30).sum(axis=1) == 0
        linked = np.unique(group[zero])
        group[np.isin(group, linked)] = linked[0]
    sizes = np.bincount(group)
    return {k: (keys[g], sizes[g]) for k, g in zip(keys, group)}


def test_gallery_groups(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    current = jobs.compact_feature_store(spark, tables).where("valid").collect()
    found = {r.row_key: (r.group_key, r.group_size) for r in jobs.group_lookalike_photos(spark, tables).collect()}
    assert found == groups_by_all_pairs({r.row_key: r.feature for r in current})
