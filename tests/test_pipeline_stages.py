"""Raw applications scored by one stored pipeline."""

import json
from dataclasses import asdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.operators.cleaning import CleaningState, apply_business_cleaning
from scorewright.operators.modelling import Bundle, BundleMeta
from scorewright.operators.stages import EncodeApplications, EngineerFeatures
from scorewright.plans import cleaning, models, scoring
from scorewright.plans.common import applications, engineered


def test_a_loaded_pipeline_scores_like_its_parts(spark, small_dir):
    bundle = models.scoring_bundle(spark, small_dir)
    cleaned = apply_business_cleaning(engineered(spark, small_dir), CleaningState(**bundle.preprocessor.state.cleaning))
    by_parts = bundle.score(bundle.preprocessor.transform(cleaned, flag_only=True), keep=[*P.KEY, "Gen_Demande", "eligible"])
    want = sorted(map(str, by_parts.collect()))
    loaded = PipelineModel.load(f"{models.bundle_path(spark, small_dir)}/pipeline")
    scored = loaded.transform(applications(spark, small_dir)).select(by_parts.columns)
    assert sorted(map(str, scored.collect())) == want
    recent = by_parts.where(F.col("Gen_Demande") >= F.lit(scoring.RAW_SCORING_FROM)).drop("Gen_Demande")
    assert sorted(map(str, scoring.score_raw_applications(spark, small_dir).collect())) == sorted(map(str, recent.collect()))


def test_encoding_learns_from_the_window_and_is_stored(spark, small_dir, tmp_path):
    rows = EngineerFeatures().transform(applications(spark, small_dir))
    first, last = map(str, P.MODEL_WINDOW)
    stage = EncodeApplications(first=first, last=last)
    stage.write().save(f"{tmp_path}/stage")
    fitted = EncodeApplications.load(f"{tmp_path}/stage").fit(rows)
    assert json.loads(fitted.getOrDefault("state")) == json.loads(cleaning.preprocessor(spark, small_dir).state.to_json())
    other = EncodeApplications(first="1900-01-01", last="1900-12-31").fit(rows).preprocessor().state
    assert other.cleaning == fitted.preprocessor().state.cleaning and not any(other.kept.values())


def test_a_folder_without_the_pipeline_holds_no_bundle(spark, tmp_path):
    meta = BundleMeta("1.0.0", "spark_gbt", ["Age_Tit"], {"Age_Tit": "float"}, 0.5, {"Age_Tit": 40.0})
    spark.createDataFrame([(json.dumps(asdict(meta)),)], "meta string").write.json(f"{tmp_path}/meta")
    with pytest.raises(FileNotFoundError):
        Bundle.load(spark, str(tmp_path))
