from stayline.model.inputs import Examples


def test_input_selection_rebuilds_only_arrays_with_dropped_features(spark, capsys):
    cases = spark.range(1).selectExpr(
        "1L period", "'A' account_id", "1 x", "2 y", "'c' c", "'d' d"
    )
    selected_df = Examples.pack(cases).only({"x", "y", "d"}).rows
    selected_df.explain()
    assert capsys.readouterr().out.count("transform(") == 1
    assert selected_df.select("numbers", "categories").first() == ([1, 2], ["d"])
