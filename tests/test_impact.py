from riskfold.operators.impact import segment_impact

SCHEMA = "channel string, pricing long, is_high_risk int, credit_score int"


def impact(spark, rows):
    found = segment_impact(spark.createDataFrame(rows, SCHEMA), ["channel", "pricing"]).collect()
    return {(r["feature"], r["segment"]): tuple(r)[2:] for r in found}


def test_groups_are_compared_with_all_customers(spark):
    rows = [("web", 2, 0, 800), ("web", 2, 0, 700), ("app", 2, 1, 400), ("app", None, 0, 600), (None, 4, 1, 300)]
    unscored = [("web", 9, None, None)]
    assert impact(spark, rows + unscored) == {
        ("channel", "web"): (2, 1.0, 750.0, 1 / 0.6),
        ("channel", "app"): (2, 0.5, 500.0, 0.5 / 0.6),
        ("channel", "Missing"): (1, 0.0, 300.0, 0.0),
        ("pricing", "2"): (3, 2 / 3, 1900 / 3, 2 / 3 / 0.6),
        ("pricing", "Missing"): (1, 1.0, 600.0, 1 / 0.6),
        ("pricing", "4"): (1, 0.0, 300.0, 0.0),
    }


def test_no_ratio_when_nobody_is_approved(spark):
    assert impact(spark, [("web", 2, 1, 350), ("Missing", 2, 1, 450), (None, 2, 1, 350)]) == {
        ("channel", "web"): (1, 0.0, 350.0, None),
        ("channel", "Missing"): (2, 0.0, 400.0, None),
        ("pricing", "2"): (3, 0.0, 1150 / 3, None),
    }
    assert impact(spark, []) == {}
