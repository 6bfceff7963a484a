"""The churn watchlist on made-up subscribers: only labelled rows decide how the others are read and scored."""

import random
from warung.plans import churn, subscribers

SCHEMA = ("UpdatedAt int, customerID string, gender string, Contract string, tenure double, MonthlyCharges double, "
          "TotalCharges double, Churn string")


def subscriber(i, churn_label, pick, **changes):
    month = pick.random() < 0.5
    row = {"UpdatedAt": 202006, "customerID": f"45{i:09d}", "gender": pick.choice(["Wanita", "Female", "Male"]),
           "Contract": "Monthly" if month else "Yearly", "tenure": float(pick.randint(1, 60)),
           "MonthlyCharges": float(pick.randint(20, 90)), "TotalCharges": float(pick.randint(100, 900)),
           "Churn": churn_label and ("Yes" if month else "No")}
    return tuple({**row, **changes}.values())


def test_cleansing_values_survive_saving(spark, tmp_path):
    fitted = subscribers.Cleansing({"tenure": 11, "x": None, "y": 2.5}, {"y": [1.0, 2.0, -0.5, None]})
    assert subscribers.Cleansing.load(spark, fitted.save(spark, str(tmp_path / "saved"))) == fitted
