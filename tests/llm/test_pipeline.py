"""The stages from raw documents to token ids, each on what the one before kept."""

from collections import Counter

import pytest

import corpus_pipeline
from gaugeflow.llm.near_duplicates import keep_one_per_group
from gaugeflow.llm.personal_data import mask_personal_data
from gaugeflow.llm.pieces import encoded, model_bytes
from gaugeflow.llm.tables import read_corpus
from gaugeflow.session import materialize


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """The documents, and what each stage makes of them."""
    base = f"{data_dir}/sf0.001"
    tables = [read_corpus(spark, base, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], base), name.replace(" ", "-")))
    return tables


def test_stages_keep_the_columns_of_documents(results):
    assert all(table.columns == results[0].columns for table in results[:-1])


def test_few_good_documents_are_rejected_and_bad_ones_go(spark, data_dir, results):
    labels = {r.doc_id: r.quality for r in read_corpus(spark, f"{data_dir}/sf0.001", "labels").collect()}
    kept = {r.doc_id for r in results[1].select("doc_id").collect()}
    good, bad = [{i for i, quality in labels.items() if quality == q} for q in (1, 0)]
    assert len(good & kept) >= 0.9 * len(good) and len(bad & kept) <= 0.2 * len(bad)


def test_each_stage_leaves_nothing_for_itself_to_do(results):
    _, _, unique, masked, _, _ = results
    assert unique.count() == results[1].select("doc_id").distinct().join(unique, "doc_id", "left_semi").count()
    assert keep_one_per_group(unique).count() == unique.count()
    texts = lambda df: {r.doc_id: r.text for r in df.collect()}
    assert texts(mask_personal_data(masked)) == texts(masked) and texts(masked).keys() == texts(unique).keys()


def test_every_copy_in_the_mix_is_encoded(results):
    mixed, pieces = results[-2:]
    expected = mixed.select("doc_id", encoded(mixed["text"], model_bytes()).alias("piece_ids"))
    bag = lambda df: Counter((r.doc_id, tuple(r.piece_ids or ())) for r in df.select("doc_id", "piece_ids").collect())
    assert bag(pieces) == bag(expected) and pieces.where("n_pieces != size(piece_ids)").isEmpty()


def test_no_documents_give_no_pieces(spark, data_dir, results):
    docs = results[0].limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
    assert docs.isEmpty()
