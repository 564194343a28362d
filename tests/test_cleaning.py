import pytest
from pyspark.sql import functions as F

from reelrank.functions import formats, text
from reelrank.operators import cleaning, features
from reelrank.sources.literal import create_local_table
from tests.tables import collect_sorted_rows, table, make_item_row


def apply_column_function(spark, function, values):
    df = create_local_table(spark, enumerate(values), "place int, value string")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", function(F.col("value")))
        )
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.transliterate,
            {"М": "m", "Ж": "zh", "Щука, 2 X": "schuka, 2 x", None: None},
        ),
        (
            text.canonical_list,
            {"Б, а, б": "а, б", "b, , a": ", a, b", "b,a": "b,a", "": ""},
        ),
        (text.list_entries, {"a,  b ,,A, a": ["a", "b ", "A", "a"], None: []}),
        (text.entry_set, {" a ,A, ,b": ["a", "b"], None: []}),
        (text.spaced_text, {"a, b": "a b", "a,  b": "a  b", None: ""}),
        (text.words, {"Чёрный юмор,юмор": ["чёрный", "юмор"], None: []}),
        (
            formats.parse_id_list,
            {
                "[ 7,7 , 01]": [7, 7, 1],
                "[]": [],
                "[1": None,
                "[1]\n": None,
                "[1 2]": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_parse_id_list_handles_very_long_lists(spark):
    ids = list(range(100_000))
    assert apply_column_function(
        spark, formats.parse_id_list, [str(ids), str(ids)[:-1]]
    ) == [ids, None]


def test_clean_users_fills_nulls_and_transliterates(spark):
    rows = [
        (1, "age_25_34", "income_60_90", "М", 1),
        (3, "age_45_54", "", "Ж", 0),
        (5, None, None, None, None),
    ]
    cleaned_df = cleaning.clean_users(
        table(spark, "users", [*rows, (6, "a", "b", "Другой", 0)])
    )
    assert collect_sorted_rows(cleaned_df) == [
        (1, "age_25_34", "income_60_90", "m", 1),
        (3, "age_45_54", "", "zh", 0),
        (5, "age_unknown", "income_unknown", "unknown", -1),
        (6, "a", "b", "drugoj", 0),
    ]
    assert collect_sorted_rows(cleaning.clean_users(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_clean_items_fills_nulls_with_defaults(spark):
    assert cleaning.clean_items(
        table(spark, "items", [make_item_row(1)])
    ).first().asDict() == {
        "item_id": 1,
        "content_type": None,
        "title": None,
        "title_orig": "None",
        "release_year": 2020,
        "genres": None,
        "countries": "россия",
        "for_kids": -1,
        "age_rating": 0,
        "studios": "unknown",
        "directors": "unknown",
        "actors": "Unknown",
        "description": "-",
        "keywords": "Unknown",
        "release_year_cat": "2020_inf",
        "for_kids_rating": -1,
    }


def test_decade_and_kids_rating_boundaries(spark):
    boundaries = [(1919, 0), (1920, 12), (2019, 13), (2020, 18)]
    items_df = table(
        spark,
        "items",
        [
            make_item_row(year, release_year=year, age_rating=age)
            for year, age in boundaries
        ],
    )
    assert collect_sorted_rows(
        cleaning.clean_items(items_df).select(
            "item_id", "release_year_cat", "for_kids_rating"
        )
    ) == [
        (1919, "inf_1920", 1),
        (1920, "1920-1930", 1),
        (2019, "2010-2020", 0),
        (2020, "2020_inf", 0),
    ]


def test_analyst_items_have_decade_bucket_and_boolean_kids_flag(spark):
    items_df = cleaning.analyst_items(
        table(
            spark,
            "items",
            [make_item_row(1, release_year=1995), make_item_row(2, for_kids=1)],
        )
    )
    assert "release_year" not in items_df.columns
    assert collect_sorted_rows(items_df.select("release_year_cat", "for_kids")) == [
        ("1990-2000", False),
        ("2020_inf", True),
    ]


def test_one_hot_preserves_fitted_columns_on_unseen_data(spark):
    users_df = create_local_table(
        spark, [(1, "m"), (2, "zh"), (3, "m")], "user_id int, sex string"
    )
    encoding = features.OneHotEncoding.fit(users_df, {"sex": "sex_"})
    assert encoding.transform(users_df).columns == [
        "user_id",
        "sex",
        "flags",
        "active",
        "sex_m",
        "sex_zh",
    ]
    assert collect_sorted_rows(
        encoding.transform(users_df).drop("sex", "flags", "active")
    ) == [(1, 1, 0), (2, 0, 1), (3, 1, 0)]
    unseen_df = create_local_table(
        spark, [(4, None), (5, "x")], "user_id int, sex string"
    )
    assert collect_sorted_rows(encoding.transform(unseen_df).drop("sex")) == [
        (4, [0, 0], [], 0, 0),
        (5, [0, 0], [], 0, 0),
    ]


def test_one_hot_avoids_column_name_collisions_and_preserves_active_names(spark):
    df = create_local_table(
        spark, [("x", "x"), ("X", "a"), ("", "")], "a string, b string"
    )
    encoded_df = features.OneHotEncoding.fit(df, {"a": "", "b": ""}).transform(df)
    assert encoded_df.columns[4:] == ["_", "X", "x_", "__", "a_", "x__"]
    assert collect_sorted_rows(encoded_df.select("active")) == [
        (["", ""],),
        (["X", "a"],),
        (["x", "x"],),
    ]


def test_one_hot_handles_high_cardinality(spark):
    ids_df = spark.range(1000, 3100)
    for value, flags in (
        features.OneHotEncoding.fit(ids_df, {"id": ""})
        .transform(ids_df)
        .select("id", "flags")
        .collect()
    ):
        assert (len(flags), sum(flags), flags[value - 1000]) == (2100, 1, 1)


def test_one_hot_rejects_cardinality_above_max_indicators(spark):
    assert features.OneHotEncoding.fit(
        spark.range(3), {"id": ""}, max_indicators=3
    ).values == {"id": ["0", "1", "2"]}
    with pytest.raises(ValueError, match="over 3 values"):
        features.OneHotEncoding.fit(spark.range(4), {"id": ""}, max_indicators=3)


def test_feature_encoder_treats_missing_id_as_null_row(spark):
    rows = [
        make_item_row(
            0, release_year=1990, content_type="film", countries="A, b", genres="b"
        ),
        make_item_row(1),
    ]
    items_df = cleaning.clean_items(
        table(spark, "items", [*rows, make_item_row(3, genres="genres_unknown")])
    )
    columns = features.FeatureColumns(
        ["release_year"], ["content_type"], ["countries", "genres"]
    )
    encoder = features.FeatureEncoder.fit(items_df, "item_id", columns)
    populated, all_null, missing, explicit_unknown = (
        row[1:]
        for row in collect_sorted_rows(encoder.attach(spark.range(4).toDF("item_id")))
    )
    assert (populated[0], all_null[0]) == (
        [1990],
        [2020],
    ) and all_null == missing == explicit_unknown
    assert (
        len(populated[1]),
        len(all_null[1]),
        len({*populated[1], *all_null[1]}),
    ) == (4, 3, 7)
