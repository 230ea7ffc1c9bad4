"""Tests for secret scanning. All credentials are fake, derived from hashes of plain words."""

import base64
import hashlib

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fleetmetrics.llm.forest import fit_forest, vote_share
from fleetmetrics.llm.secret_findings import generate_synthetic_findings
from fleetmetrics.llm.secret_scan import PLACEHOLDER, fit_secret_model, detect_secrets
from tests.llm.corpus import make_documents, collect_by_doc_id, random_text, table

HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
BASE64_SECRET = base64.b64encode(hashlib.sha256(b"invented").digest(), b"xy").decode()[
    :36
]
FINDING_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_synthetic_findings(spark))


def scan_texts(spark, model, texts: list) -> list:
    return collect_by_doc_id(
        make_documents(spark, texts), detect_secrets(model, "text", "source")
    )


def test_redacts_only_credentials(spark, model):
    cases = {
        'kalo token = "{}" minu': HEX_SECRET,
        'A,!! TOKEN = "{}"!! B': HEX_SECRET.upper(),
        "export API_KEY={}\nrun": BASE64_SECRET,
        "curl -H 'Authorization: Bearer {}' host": BASE64_SECRET,
        "clone with {} today": f"ghp_{BASE64_SECRET}",
        "postgres://admin:{}@db.example.com/": f"{BASE64_SECRET[:9]}7",
        f"commit {HEX_SECRET[::-1]}\npassword: '{{}}'": f"{BASE64_SECRET[:10]}#1",
    }
    results = scan_texts(
        spark, model, [template.format(secret) for template, secret in cases.items()]
    )
    assert [row.redacted for row in results] == [
        template.format(PLACEHOLDER) for template in cases
    ]
    assert [[(s.length, s.sha256) for s in row.secrets] for row in results] == [
        [(len(secret), hashlib.sha256(secret.encode()).hexdigest())]
        for secret in cases.values()
    ]


def test_classifier_filters_false_positive_candidates(spark, model):
    texts = [
        f"fixed in {HEX_SECRET} last week",
        f'checksum = "{HEX_SECRET}"',
        'token = "YOUR_ACCESS_TOKEN_HERE"',
        'password = "${DB_PASSWORD}"',
        "api_key: 'xxxxxxxxxxxxxxxxxxxxxxxx'",
        "kalo 4111222233334444 minu",
        "see RequestHandlerFactory2 for more",
    ]
    assert list(map(tuple, scan_texts(spark, model, texts))) == [
        (1, [], text) for text in texts
    ]


def test_classifies_held_out_findings_accurately(spark, model):
    held_out_df = generate_synthetic_findings(spark, 7000).offset(6000)
    scan_result = detect_secrets(
        model, F.concat("before", "candidate", "after"), "path"
    )
    is_correct = (F.size(scan_result["secrets"]) > 0) == F.col("is_secret")
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] >= 0.98


def test_handles_null_empty_and_very_long_texts(spark, model):
    long_template = f"{random_text(0, 100_000)} {'z' * 200_000} secret='{{}}'"
    results = scan_texts(spark, model, [None, "", long_template.format(HEX_SECRET)])
    assert [row.redacted for row in results] == [
        None,
        "",
        long_template.format(PLACEHOLDER),
    ]
    assert [row.n_candidates for row in results] == [0, 0, 1]
    assert scan_texts(spark, model, []) == []


def test_model_learns_safe_paths_from_custom_findings(spark):
    findings = [
        (path, "key=", hashlib.md5(bytes([n])).hexdigest(), None, path == ".env")
        for n in range(50)
        for path in (".env", "tests/data.py")
    ]
    model = fit_secret_model(
        spark.createDataFrame([*findings, (None,) * 5], FINDING_SCHEMA)
    )
    records = [
        (n, f"key={HEX_SECRET}", None, path)
        for n, path in enumerate([".env", "tests/more.py"])
    ]
    results = collect_by_doc_id(
        table(spark, "documents", records), detect_secrets(model, "text", "source")
    )
    assert [len(row.secrets) for row in results] == [1, 0]


def test_treats_all_candidates_as_secrets_without_training_data(spark):
    model = fit_secret_model(spark.createDataFrame([], FINDING_SCHEMA))
    assert (
        scan_texts(spark, model, [f"commit {HEX_SECRET}"])[0].redacted
        == f"commit {PLACEHOLDER}"
    )


def test_vote_share_matches_mllib_tree_predictions(spark):
    features = F.array(
        *(F.pmod(F.xxhash64("id", F.lit(n)), F.lit(100)) / 7 for n in range(3))
    )
    examples = spark.range(300, numPartitions=1).select(features.alias("features"))
    examples = examples.withColumn(
        "label", F.expr("features[0] + features[1] > 2 * features[2]")
    )
    scored_df = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
        vote_share(fit_forest(examples, trees=3, depth=4), F.col("features")).alias(
            "share"
        ),
    )
    trees = RandomForestClassifier(numTrees=3, maxDepth=4, seed=0).fit(scored_df).trees
    for row in scored_df.take(40):
        assert row.share == sum(tree.predict(row.features) for tree in trees) / 3


def test_secret_scan_plan_has_no_python_udf_or_shuffle(
    spark, model, sample_tables, capsys
):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    docs.select(detect_secrets(model, "text", "source")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
