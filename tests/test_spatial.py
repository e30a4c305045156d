import math

import numpy as np
from homestat.plans import stages


def test_spatial_features_store_only_what_clustering_reads(spark, data_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(stages, "saved", lambda df, path, real=stages.saved: stored.append(df.columns) or real(df, path))
    sales = stages.engineer_sales(spark, f"{data_dir}/sf0.001")
    assert stages.spatial(sales, k=5, n_init=1).count() == sales.count()
    assert stored == [["Latitude", "Longitude", "YrMo", "Price_Per_SqFt"]]
