from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import queries
from lotwatch.llm.quality import (
    QualityModel,
    QualitySettings,
    _forward,
    extract_passage_features,
    log_loss_gradient,
)
from lotwatch.llm.toxicity import ToxicityModel, ToxicitySettings
from lotwatch.llm.training import training_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_words,
)


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")


@pytest.mark.parametrize(
    "query, label, rare, floor",
    [
        (queries.toxicity_scores, "toxic", 1, 0.85),
        (queries.quality_scores, "quality", 0, 0.95),
    ],
)
def test_held_out_precision_and_recall(spark, data_dir, query, label, rare, floor):
    source_dir = data_dir / "sf0.1"
    held_out_pdf = (
        query(spark, source_dir)
        .where("held_out")
        .join(spark.read.parquet(f"{source_dir}/labels.parquet"), "doc_id")
        .toPandas()
    )
    y_true = held_out_pdf[label] == rare
    y_pred = held_out_pdf.predicted == rare
    assert held_out_pdf.score.between(0, 1).all()
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= floor


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Synthetic XOR data: each of two harmless words is toxic only when paired with one of two fictional groups.
    rng, texts, labels = random.Random(1), [], []
    for _ in range(1500):
        word_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        texts.append(
            " ".join(
                [
                    *generate_words(rng, 8),
                    ["weeds", "moths"][word_idx],
                    ["Zorbs", "Quils"][group_idx],
                ]
            )
        )
        labels.append(int(word_idx == group_idx))
    docs_df = create_documents_df(spark, texts)

    def evaluate_accuracy(num_factors: int) -> float:
        predictions = collect_by_id(
            ToxicityModel.fit(
                docs_df,
                create_labels_df(spark, labels[:1200]),
                ToxicitySettings(factors=num_factors),
            ).score(docs_df)
        )
        return np.mean(
            [
                (predictions[doc_id].score >= 0.5) == labels[doc_id]
                for doc_id in range(1200, 1500)
            ]
        )

    assert evaluate_accuracy(4) > 0.95 and evaluate_accuracy(0) < 0.65


def test_attention_locates_low_quality_passage_in_long_document(spark):
    # The spam text is synthetic.
    rng, spam = random.Random(2), " $$$ WIN!!! ###" * 30
    labels = [i % 2 for i in range(300)]
    texts = [
        " ".join(generate_words(rng, 150))
        + spam * (1 - label)
        + " ".join(generate_words(rng, 150))
        for label in labels
    ]
    clean_text = " ".join(generate_words(rng, 3000))
    docs_df = create_documents_df(spark, [*texts, clean_text, clean_text + spam])
    model = QualityModel.fit(docs_df, create_labels_df(spark, labels))
    predictions = collect_by_id(model.score(docs_df))
    assert predictions[300].score > 0.9 and predictions[301].score < 0.7
    passages = model.attention(docs_df.where("doc_id = 301")).collect()
    assert sum(p.weight for p in passages) == pytest.approx(1)
    assert (
        max(passages, key=lambda p: p.weight).first_byte
        > len(clean_text.encode()) - 400
    )


def test_backpropagation_matches_finite_differences(spark):
    rng = random.Random(3)
    labels = np.array([1, 0, 1])
    texts = [" ".join(generate_words(rng, num_words)) for num_words in (200, 300, 0)]
    weights = QualityModel.fit(
        create_documents_df(spark, texts),
        create_labels_df(spark, [0, 1, 1]),
        QualitySettings(steps=5),
    ).weights
    features, bags, _ = extract_passage_features(pa.array(texts))
    for name, gradient in log_loss_gradient(weights, features, bags, labels).items():
        step = 1e-5 * np.random.default_rng(0).normal(size=gradient.shape)
        logits = [
            _forward(weights | {name: weights[name] + s}, features, bags)["log_odds"]
            for s in (step, -step)
        ]
        loss_plus, loss_minus = (
            np.mean(np.logaddexp(0, z) - labels * z) for z in logits
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


@pytest.mark.parametrize("kind, untrained", [(ToxicityModel, 0.1), (QualityModel, 0.9)])
def test_scores_are_valid_for_edge_cases_and_missing_labels(spark, kind, untrained):
    texts = [*EDGE_CASE_TEXTS, "word " * 500_000, "x" * 200_000]
    docs_df = create_documents_df(spark, texts)
    model = kind.fit(docs_df, create_labels_df(spark, [1, 0, None, 1, 7, 0]))
    scored_df = model.score(docs_df.union(docs_df), "chance")
    assert scored_df.columns == [*docs_df.columns, "chance"]
    probs = np.array(
        [row.chance for row in scored_df.orderBy("doc_id").select("chance").collect()]
    ).reshape(-1, 2)
    assert len(probs) == len(texts) and ((0 <= probs) & (probs <= 1)).all()
    assert probs[:, 0] == pytest.approx(probs[:, 1]) and probs[0] == pytest.approx(
        probs[1]
    )
    assert model.score(create_documents_df(spark, [])).count() == 0
    untrained_scores_df = kind.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    ).score(docs_df)
    assert [
        row.score for row in untrained_scores_df.select("score").collect()
    ] == pytest.approx([untrained] * len(texts))


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, [f"text {n % 200:03}" for n in range(400)])
    labels_df = create_labels_df(spark, [1] * 400)
    sample_rows = training_sample(docs_df, labels_df, 50, 10**6).collect()
    assert len({row.text for row in sample_rows}) == len(sample_rows) == 50
    assert set(sample_rows) == set(
        training_sample(docs_df.repartition(7), labels_df, 50, 10**6).collect()
    )
    assert (
        training_sample(docs_df, labels_df, 50, 100)
        .agg(F.sum(F.length("text")))
        .first()[0]
        == 96
    )
