import pytest

from riskfold.operators.preprocess import CustomerPreprocessor, long_features


def _frame(spark):
    rows = [("a", 1.0, "b"), ("b", 2.0, "a"), ("c", 3.0, "a"), ("d", 10.0, "c"), ("e", None, None)]
    return spark.createDataFrame(rows, "CustomerId string, x double, c string")


def test_numeric_and_categorical_preprocessing(spark):
    df = _frame(spark)
    pre = CustomerPreprocessor(numeric=["x"], categorical=["c"]).fit(df)
    assert pre.medians["x"] == 2.5
    mean, std, constant = pre.scaling["x"]
    assert mean == pytest.approx(3.7) and std == pytest.approx(3.218695, rel=1e-6) and not constant
    assert pre.fills["c"] == "a"
    assert pre.feature_names == ["num__x", "cat__c_a", "cat__c_b", "cat__c_c"]
    rows = {r.CustomerId: r.features.toArray().tolist() for r in pre.transform(df).collect()}
    assert rows["e"][0] == pytest.approx((2.5 - 3.7) / 3.218695, rel=1e-6)
    assert rows["e"][1:] == [1.0, 0.0, 0.0]
    unseen = spark.createDataFrame([("z", 2.5, "zz")], "CustomerId string, x double, c string")
    assert pre.transform(unseen).first().features.toArray().tolist()[1:] == [0.0, 0.0, 0.0]
    longv = long_features(pre.transform(df), pre.feature_names).where("CustomerId = 'a'").orderBy("position").collect()
    assert [r.feature_name for r in longv] == pre.feature_names and longv[0].position == 0


def test_constant_and_all_null_columns(spark):
    rows = [("a", 5.0, None), ("b", 5.0, None)]
    df = spark.createDataFrame(rows, "CustomerId string, k double, n double")
    pre = CustomerPreprocessor(numeric=["k", "n"], categorical=[]).fit(df)
    assert pre.feature_names == ["num__k"]
    assert [r.features[0] for r in pre.transform(df).collect()] == [0.0, 0.0]


def test_transform_before_fit_raises(spark):
    with pytest.raises(RuntimeError):
        CustomerPreprocessor().transform(_frame(spark))


def test_saved_model_round_trip(spark, tmp_path):
    from pyspark.ml import PipelineModel

    df = _frame(spark)
    pre = CustomerPreprocessor(numeric=["x"], categorical=["c"]).fit(df)
    path = str(tmp_path / "pre")
    pre.model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(df).orderBy("CustomerId").collect()
    first = pre.transform(df).orderBy("CustomerId").collect()
    assert [r.features for r in again] == [r.features for r in first]


def test_empty_text_is_a_category_and_constants_become_zero(spark):
    rows = [("a", "", 0.1), ("b", "x", 0.1), ("c", "", 0.1)]
    df = spark.createDataFrame(rows, "CustomerId string, shop string, fee double")
    fitted = CustomerPreprocessor(["fee"], ["shop"]).fit(df)
    assert fitted.feature_names == ["num__fee", "cat__shop_", "cat__shop_x"]
    vectors = {r["CustomerId"]: list(r["features"].toArray()) for r in fitted.transform(df).collect()}
    assert vectors == {"a": [0.0, 1.0, 0.0], "b": [0.0, 0.0, 1.0], "c": [0.0, 1.0, 0.0]}
