"""Sale prices by age band against pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from herdspark.plans.reports import sale_price_by_age


def test_sale_price_by_age(spark, sf001):
    got = sale_price_by_age(spark, sf001).toPandas().set_index("age_band")
    sold = pd.read_parquet(f"{sf001}/animals_slaughter.parquet").drop(columns=["customer_id", "created_at"]).drop_duplicates()
    herd = pd.read_parquet(f"{sf001}/animal.parquet").dropna(subset=["AniBirthday", "AniLifeNumber"])
    births = herd.groupby(herd["AniLifeNumber"].str.replace(" ", ""))["AniBirthday"].min()
    sold = sold.dropna(subset=["selling_price"])
    sold["birth"] = pd.to_datetime(sold["national_number"].str.replace(" ", "").map(births))
    sold = sold.dropna(subset=["birth"])
    sale = pd.to_datetime(sold["date"])
    months = (sale.dt.year - sold["birth"].dt.year) * 12 + sale.dt.month - sold["birth"].dt.month
    months -= (sale.dt.day < sold["birth"].dt.day).astype(int)
    bands = pd.cut(months, [-10_000, 52, 66, 83, 10_000], labels=["< 53m", "53-66m", "67-83m", "84m+"]).astype(str)
    price = sold["selling_price"].groupby(bands)
    assert set(got.index) == set(price.groups)
    for column, want in (("n", price.size()), ("mean_price", price.mean()), ("median_price", price.median()), ("sd_price", price.std())):
        assert got[column].to_dict() == pytest.approx(want.to_dict(), nan_ok=True)
    within = ((sold["selling_price"] - price.transform("mean")) ** 2).sum()
    total = ((sold["selling_price"] - sold["selling_price"].mean()) ** 2).sum()
    k, n = len(got), len(sold)
    assert got["f"].iloc[0] == pytest.approx((total - within) / (k - 1) / (within / (n - k)))
