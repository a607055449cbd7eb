"""Test models trained on weighted aggregates against row-level models, a numerical optimum and holdout metrics."""

import math
import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, lit

from beatbook.catalog import QUERIES
from beatbook.learning import features, prepare, sql
from beatbook.learning.holdout import Holdout
from beatbook.learning.importance import (
    get_impurity_importances,
    compute_permutation_importances,
)
from beatbook.learning.model import ArrestModel
from beatbook.learning.training import HYPERPARAMETERS, TrainingSet
from beatbook.sources.synthetic import generate_incidents
from beatbook.sources.tables import read_table
from beatbook.workspace import checkpoint_dataframe
from tests.helpers import (
    collect_sorted,
    run_duckdb,
    make_incident,
    pairwise_auc,
    make_dataframe,
    type_rate_auc,
    write_tables,
)

FEATURES = ["primary_type", "hour", "domestic", "district"]
FAST_MODEL_PARAMS = {
    "logistic": {},
    "forest": {"numTrees": 5},
    "boosted": {"maxIter": 2},
}


def _load_complete_incidents(data_dir):
    rows = (
        run_duckdb(data_dir, sql.DROP_INCOMPLETE_ROWS)
        .select([*FEATURES, "arrest", "incident_year"])
        .to_pandas()
    )
    return rows.assign(label=rows["arrest"].astype(int))


def _slots(rows, training_rows):
    def encode_column(name):
        counts = training_rows[name].value_counts()
        ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
        return rows[name].map({value: code for code, (value, _) in enumerate(ranked)})

    feature_columns = [
        encode_column("primary_type"),
        rows["hour"],
        encode_column("domestic"),
        rows["district"],
    ]
    return np.column_stack([np.ones(len(rows)), *feature_columns])


def _objective(x, y, penalties, beta):
    margins = x @ beta
    return np.mean(np.logaddexp(0, margins) - y * margins) + 0.005 * penalties @ beta**2


def _newton_optimum(x, y, penalties):
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        prob = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (prob - y) / len(y) + 0.01 * penalties * beta
        hessian = (x.T * (prob * (1 - prob))) @ x / len(y) + np.diag(0.01 * penalties)
        beta -= np.linalg.solve(hessian, gradient)
    return beta


def _make_incidents_with_type_signal(count=2000, **overrides):
    """Generate incidents in which only primary_type is predictive of an arrest."""
    rng = random.Random(11)
    primary_types = rng.choices("ABCD", k=count)
    return [
        make_incident(
            incident_id,
            **{
                "primary_type": primary_type,
                "arrest": rng.random() < (0.9 if primary_type in "AC" else 0.1),
                "domestic": rng.random() < 0.3,
                "district": rng.randint(1, 5),
                **overrides,
            },
        )
        for incident_id, primary_type in enumerate(primary_types)
    ]


def test_with_model_columns_preserves_existing_columns(spark):
    df = (
        make_dataframe(spark, "incidents", [make_incident()])
        .drop("domestic")
        .withColumn("domestic_str", lit("mine"))
    )
    assert collect_sorted(
        prepare.with_model_columns(df).select("hour", "label", "domestic_str")
    ) == [(17, 0, "mine")]


def test_filter_complete_rows_is_idempotent(spark, awkward_dir):
    cleaned_df = QUERIES["drop_incomplete_rows"](spark, awkward_dir)
    assert prepare.filter_complete_rows(cleaned_df).count() == cleaned_df.count() > 0


def test_category_indices_match_string_indexer(spark, medium_dir):
    df = prepare.filter_complete_rows(read_table(spark, medium_dir, "incidents"))
    for indexer in features.fit_indexers(features.index_categories(df)):
        assert (
            indexer.labels
            == StringIndexer(inputCol=indexer.getInputCol(), outputCol="code")
            .fit(df)
            .labels
        )


def test_joined_vectors_match_pipeline_and_are_valid_classifier_input(
    spark, awkward_dir
):
    incidents = read_table(spark, awkward_dir, "incidents")
    joined = features.build_feature_vectors(incidents)
    encoded = TrainingSet.of_incidents(incidents).encoder.transform(
        prepare.filter_complete_rows(incidents)
    )
    assert collect_sorted(features.unpack_feature_vectors(joined)) == collect_sorted(
        features.unpack_feature_vectors(encoded)
    )
    attrs = joined.schema["features"].metadata["ml_attr"]["attrs"]
    assert [(attr["idx"], attr["name"]) for attr in attrs["nominal"]] == [
        (0, "crime_code"),
        (2, "dom_code"),
    ]
    assert [(attr["idx"], attr["name"]) for attr in attrs["numeric"]] == [
        (1, "hour"),
        (3, "district"),
    ]
    assert RandomForestClassifier(numTrees=2).fit(joined).numFeatures == 4


def test_rejects_high_cardinality_features_unless_limit_is_raised(spark):
    session = spark.newSession()
    session.conf.set(features.MAX_CATEGORIES_SETTING, "3")
    incidents = make_dataframe(
        session, "incidents", _make_incidents_with_type_signal(50)
    )
    with pytest.raises(ValueError, match="more than 3 categories"):
        TrainingSet.of_incidents(incidents)
    assert TrainingSet.of_incidents(incidents, max_categories=6).n_rows == 50


def test_forest_on_aggregates_matches_row_level_forest_within_seed_noise(spark):
    incidents = generate_incidents(spark, 30_000).withColumn(
        "district", col("district") % 2
    )
    training_set = TrainingSet.of_incidents(incidents)
    df = checkpoint_dataframe(
        training_set.encoder.transform(prepare.filter_complete_rows(incidents)).select(
            "features", "label"
        )
    )
    forests = [
        RandomForestRegressor(**HYPERPARAMETERS["forest"] | {"seed": seed}).fit(df)
        for seed in (1, 2, 3)
    ]
    forests.append(training_set.fit("forest").pipeline.stages[-1])
    *row_preds, agg_preds = (
        np.array(forest.transform(df).select("prediction").toArrow()[0])
        for forest in forests
    )
    seed_noise = max(
        abs(left - right).mean() for left, right in combinations(row_preds, 2)
    )
    assert (
        training_set.n_rows == 30_000
        and abs(agg_preds - np.mean(row_preds, axis=0)).mean() <= seed_noise
    )


def test_boosting_on_aggregates_matches_row_level_boosting(spark, medium_dir):
    incidents = read_table(spark, medium_dir, "incidents").where(
        "district BETWEEN 1 AND 25"
    )
    training_set = TrainingSet.of_incidents(incidents)
    complete_df = prepare.filter_complete_rows(incidents)
    encoded_df = training_set.encoder.transform(complete_df)
    row_preds = (
        GBTClassifier(maxIter=4, maxDepth=3, maxBins=64)
        .fit(encoded_df)
        .transform(encoded_df)
    )
    agg_preds = training_set.fit("boosted", maxIter=4, maxDepth=3).score(complete_df)
    expected = collect_sorted(
        row_preds.select("incident_id", "updated_at", vector_to_array("probability")[1])
    )
    actual = collect_sorted(
        agg_preds.select("incident_id", "updated_at", "probability")
    )
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-9
    )


def test_decision_stump_splits_types_by_arrest_rate_not_count(spark):
    counts_by_type = {"A": (20, 18), "B": (300, 30), "C": (50, 45), "D": (900, 90)}
    rows = [
        make_incident(primary_type=name, arrest=i < n_arrests)
        for name, (n_rows, n_arrests) in counts_by_type.items()
        for i in range(n_rows)
    ]
    incidents = make_dataframe(spark, "incidents", rows)
    stump_params = {
        "numTrees": 1,
        "maxDepth": 1,
        "bootstrap": False,
        "featureSubsetStrategy": "all",
    }
    scored = (
        TrainingSet.of_incidents(incidents)
        .fit("forest", **stump_params)
        .score(incidents)
    )
    probabilities = dict(scored.select("primary_type", "probability").collect())
    assert probabilities == pytest.approx({"A": 0.9, "B": 0.1, "C": 0.9, "D": 0.1})


@pytest.mark.parametrize("name", ["logistic", "forest", "boosted"])
def test_arrest_models_on_full_dataset(spark, medium_dir, tmp_path, name):
    scored = QUERIES[f"{name}_arrest_model"](
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    columns = [*FEATURES, "label"]
    assert (
        scored[columns].value_counts().to_dict()
        == _load_complete_incidents(medium_dir)[columns].value_counts().to_dict()
    )
    train = scored[scored["split_name"] == "train"]
    assert abs(len(train) - 0.8 * len(scored)) <= 2 * math.sqrt(len(scored))
    (report,) = spark.read.parquet(str(tmp_path / "training")).collect()
    assert (report.model_name, report.n_train) == (
        name,
        len(train),
    ) and report.train_seconds > 0

    is_known = scored["primary_type"].isin(train["primary_type"])
    assert (scored["probability"].notna() == is_known).all() and (
        scored["prediction"].notna() == is_known
    ).all()
    known = scored[is_known]
    assert (known["prediction"] == (known["probability"] > 0.5)).all()
    assert known.groupby(FEATURES)["probability"].nunique().max() == 1
    if name == "logistic":
        x = _slots(train, train)
        beta = _newton_optimum(x, train["label"].to_numpy(), x.var(axis=0, ddof=1))
        assert (
            np.abs(
                known["probability"] - 1 / (1 + np.exp(-_slots(known, train) @ beta))
            ).max()
            < 0.001
        )
    else:
        test = known[known["split_name"] == "test"]
        assert (
            pairwise_auc(test["label"], test["probability"])
            >= type_rate_auc(train, test) - 0.03
        )


@pytest.fixture(params=["medium_dir", "hot_cell"])
def fitting_dir(request, tmp_path):
    if request.param == "medium_dir":
        return request.getfixturevalue("medium_dir")
    skewed_rows = [
        make_incident(
            -1, primary_type="", date_text="01/01/2024 03:00:00 AM", arrest=True
        )
    ] * 900
    return write_tables(
        tmp_path, incidents=_make_incidents_with_type_signal(600) + skewed_rows
    )


def test_coefficients_minimise_the_objective(spark, fitting_dir):
    rows = _load_complete_incidents(fitting_dir)
    x = _slots(rows, rows)
    y = rows["label"].to_numpy()
    terms = (
        QUERIES["logistic_coefficients"](spark, fitting_dir)
        .toPandas()
        .set_index("term")
    )
    terms = terms.loc[["intercept", *features.ASSEMBLER_INPUT_COLUMNS]]
    variances = x.var(axis=0, ddof=1)
    assert terms["std_dev"].tolist() == pytest.approx(
        [math.nan, *np.sqrt(variances[1:])], nan_ok=True
    )
    min_loss = _objective(x, y, variances, _newton_optimum(x, y, variances))
    assert (
        _objective(x, y, variances, terms["coefficient"].to_numpy()) <= min_loss + 1e-9
    )


def test_category_effects_minimise_the_objective(spark, fitting_dir):
    rows = _load_complete_incidents(fitting_dir)
    categories = (
        rows[FEATURES]
        .astype(str)
        .assign(domestic=rows["domestic"].map({True: "true", False: "false"}))
    )
    effects = QUERIES["logistic_category_effects"](spark, fitting_dir).collect()
    assert len(effects) == 1 + categories.nunique().sum()
    x = np.column_stack(
        [
            (
                np.ones(len(rows))
                if row.feature == "intercept"
                else categories[row.feature] == row.category
            )
            for row in effects
        ]
    )
    y = rows["label"].to_numpy()
    variances = x.var(axis=0)
    assert [row.n_rows for row in effects] == x.sum(axis=0).tolist()
    min_loss = _objective(x, y, variances, _newton_optimum(x, y, variances))
    assert (
        _objective(x, y, variances, np.array([row.effect for row in effects]))
        <= min_loss + 1e-8
    )


def test_one_hot_encoding_outperforms_ordinal_on_non_monotonic_rates(spark, tmp_path):
    sizes_and_rates = {"A": (1100, 10), "B": (1000, 90), "C": (900, 10)}
    rows = [
        make_incident(primary_type=name, arrest=i % 100 < rate)
        for name, (n_rows, rate) in sizes_and_rates.items()
        for i in range(n_rows)
    ]
    results = QUERIES["logistic_encoding_comparison"](
        spark, write_tables(tmp_path, incidents=rows)
    ).collect()
    assert len({(row.n_positive, row.n_negative) for row in results}) == 1
    assert {row.encoding: row.auc for row in results} == pytest.approx(
        {"codes": 0.53, "categories": 0.88}, abs=0.06
    )


def test_constant_features_have_zero_coefficients_and_importance(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, incidents=_make_incidents_with_type_signal(domestic=True, district=7)
    )
    coefficients = {
        row.term: row[1:]
        for row in QUERIES["logistic_coefficients"](spark, data_dir).collect()
    }
    assert [
        coefficients[column] for column in features.ASSEMBLER_INPUT_COLUMNS[1:]
    ] == [(0, 0)] * 3
    effects = {
        row.feature: row.effect
        for row in QUERIES["logistic_category_effects"](spark, data_dir).collect()
    }
    assert [effects[name] for name in FEATURES[1:]] == [0] * 3
    assert QUERIES["forest_feature_importances"](spark, data_dir).collect() == [
        ("crime_code", 1.0, 1, "+" * 50),
        ("hour", 0.0, 2, ""),
        ("dom_code", 0.0, 3, ""),
        ("district", 0.0, 4, ""),
    ]


def test_primary_type_has_highest_forest_importance(spark, medium_dir):
    rows = QUERIES["forest_feature_importances"](spark, medium_dir).collect()
    assert (rows[0].feature, [row.rank_no for row in rows]) == (
        "crime_code",
        [1, 2, 3, 4],
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert [row.bar for row in rows] == [
        "+" * round(50 * row.importance) for row in rows
    ]


def test_permutation_reduces_auc_only_for_informative_feature(spark, tmp_path):
    data_dir = write_tables(tmp_path, incidents=_make_incidents_with_type_signal(6000))
    rows = {
        row.feature: row
        for row in QUERIES["boosted_permutation_importances"](spark, data_dir).collect()
    }
    assert rows["primary_type"].base_auc == pytest.approx(0.9, abs=0.04)
    assert rows["primary_type"].shuffled_auc == pytest.approx(0.5, abs=0.07)
    assert rows["hour"].auc_drop == 0
    assert (
        abs(rows["district"].auc_drop) < 0.03 and abs(rows["domestic"].auc_drop) < 0.03
    )


def test_cross_validation_tests_each_row_once_and_selects_best_mean_auc(
    spark, medium_dir
):
    trials = QUERIES["cross_validated_forest"](spark, medium_dir).toPandas()
    rows = _load_complete_incidents(medium_dir)
    assert sorted(zip(trials["max_depth"], trials["fold"])) == list(
        product((3, 5, 8), (1, 2, 3))
    )
    assert (
        set(trials["n_complete"])
        == set(trials.groupby("max_depth")["n_test"].sum())
        == {len(rows)}
    )
    assert (
        abs(trials["n_test"] - len(rows) / 3) <= 5 * math.sqrt(len(rows) * 2 / 9)
    ).all()
    mean_aucs = trials.groupby("max_depth")["auc"].mean()
    assert trials["mean_auc"].tolist() == pytest.approx(
        mean_aucs[trials["max_depth"]].tolist()
    )
    assert (trials["chosen"] == (trials["max_depth"] == mean_aucs.idxmax())).all()
    assert mean_aucs.max() >= type_rate_auc(rows, rows) - 0.03


def test_learning_curve_uses_nested_samples_and_fixed_test_set(spark, medium_dir):
    curve = QUERIES["sample_size_curve"](spark, medium_dir).toPandas()
    rows = _load_complete_incidents(medium_dir)
    curve = curve.set_index("sample_pct").sort_index()
    assert curve.index.tolist() == [1, 5, 25, 100]
    assert set(curve["n_test"]) == {len(rows) - curve.loc[100, "n_train"]}
    expected_sizes = 0.008 * curve.index.to_numpy() * len(rows)
    assert (abs(curve["n_train"] - expected_sizes) <= 5 * np.sqrt(expected_sizes)).all()
    assert curve["n_skipped"].is_monotonic_decreasing and curve.loc[1, "n_skipped"] > 0
    assert curve.loc[100, "auc"] >= max(
        curve.loc[1, "auc"], type_rate_auc(rows, rows) - 0.03
    )


def test_backtest_trains_on_earlier_years_only(spark, medium_dir):
    rows = _load_complete_incidents(medium_dir)
    latest_year = rows["incident_year"].max()
    train = rows[rows["incident_year"] < latest_year]
    test = rows[rows["incident_year"] == latest_year]
    known = test[test["primary_type"].isin(train["primary_type"])]
    results = {
        row.model_name: row
        for row in QUERIES["latest_year_backtest"](spark, medium_dir).collect()
    }
    expected_counts = (
        len(train),
        len(test),
        len(test) - len(known),
        known["label"].sum(),
    )
    assert {name: row[1:5] for name, row in results.items()} == dict.fromkeys(
        FAST_MODEL_PARAMS, expected_counts
    )
    assert (
        min(results["forest"].auc, results["boosted"].auc)
        >= type_rate_auc(train, known) - 0.03
    )


@pytest.mark.parametrize("name", FAST_MODEL_PARAMS)
@pytest.mark.parametrize(
    "rows",
    [
        [make_incident(arrest=True)],
        _make_incidents_with_type_signal(40, arrest=False),
        [make_incident(arrest=True), make_incident(arrest=False)],
        [make_incident(primary_type=f"T{i}", arrest=i % 2 == 0) for i in range(150)],
    ],
    ids=["one row", "one label", "equal features", "more types than bins"],
)
def test_degenerate_training_sets_produce_valid_probabilities(spark, name, rows):
    incidents = make_dataframe(spark, "incidents", rows)
    scored = (
        TrainingSet.of_incidents(incidents)
        .fit(name, **FAST_MODEL_PARAMS[name])
        .score(incidents)
        .collect()
    )
    assert len(scored) == len(rows) and all(0 <= row.probability <= 1 for row in scored)
    if len({row["arrest"] for row in rows}) == 1:
        assert {row.prediction for row in scored} == {int(rows[0]["arrest"])}


def test_reloaded_model_matches_original_and_assigns_status_to_every_row(
    spark, tmp_path
):
    model_dir = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        ArrestModel.load(spark, model_dir)
    cases = [
        {},
        {"arrest": None},
        {"primary_type": "a"},
        {"domestic": True},
        {"district": None},
        {"date_text": "?"},
    ]
    rows = [
        make_incident(i, **{"primary_type": "A", **overrides})
        for i, overrides in enumerate(cases)
    ]
    rows = make_dataframe(spark, "incidents", rows)

    ArrestModel(None).save(spark, model_dir)
    assert [
        row.status for row in ArrestModel.load(spark, model_dir).score(rows).collect()
    ] == ["unseen"] * 4 + ["incomplete"] * 2

    incidents = make_dataframe(
        spark, "incidents", _make_incidents_with_type_signal(domestic=False)
    )
    model = TrainingSet.of_incidents(incidents).fit("forest", numTrees=5)
    model.save(spark, model_dir)
    scored = ArrestModel.load(spark, model_dir).score(rows).collect()
    assert (
        scored
        == model.score(rows).collect()
        == model.score_table(rows).orderBy("incident_id").collect()
    )
    assert [(row.status, row.prediction) for row in scored] == [
        *[("ok", 1)] * 2,
        *[("unseen", None)] * 2,
        *[("incomplete", None)] * 2,
    ]


def test_empty_training_set_returns_empty_or_null_results(spark, empty_dir):
    assert QUERIES["logistic_coefficients"](spark, empty_dir).count() == 0
    assert QUERIES["logistic_category_effects"](spark, empty_dir).count() == 0
    assert QUERIES["forest_arrest_model"](spark, empty_dir).count() == 0
    assert QUERIES["score_new_incidents"](spark, empty_dir).count() == 0
    trials = QUERIES["cross_validated_forest"](spark, empty_dir).collect()
    assert {row[2:] for row in trials} == {(0, 0, None, None, False)}
    backtests = QUERIES["latest_year_backtest"](spark, empty_dir).collect()
    assert {row[1:] for row in backtests} == {(0, 0, 0, 0, None, None)}
    assert {
        row[1:] for row in QUERIES["sample_size_curve"](spark, empty_dir).collect()
    } == {(0, 0, 0, None, None)}
    assert {
        row.importance
        for row in get_impurity_importances(spark, ArrestModel(None)).collect()
    } == {0}
    holdout = Holdout(read_table(spark, empty_dir, "incidents"))
    assert collect_sorted(
        compute_permutation_importances(ArrestModel(None), holdout.test_rows)
    ) == [(name, None, None, None) for name in sorted(FEATURES)]
