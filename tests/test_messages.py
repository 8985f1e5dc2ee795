"""SMS vocabulary, sequences and classifier."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, data_dir

from tripwright.plans import messages
from tripwright.sqltext import reference_sql
from tripwright.text import vocabulary


@pytest.mark.parametrize("name", ["build_vocabulary", "encode_sequences"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    assert_same_rows(getattr(messages, name)(spark, tables), reference_sql(name), tables)


def test_case_and_padding(spark):
    # Messages made up for the test.
    rows = [(1, "Kaka kaka KAKA  hi", 0), (2, None, 1), (3, "  a kaka_2 kaka  ", 0)]
    msgs = spark.createDataFrame(rows, "message_id long, sms string, spam int")
    vocab = vocabulary.build_vocabulary(msgs)
    got = {r.term: (r.term_id, r["count"]) for r in vocab.collect()}
    assert got == {"hi": (0, 1), "kaka": (1, 4), "kaka_2": (2, 1)}
    seqs = {r.message_id: r.ids for r in vocabulary.encode_sequences(msgs, vocab).collect()}
    assert seqs[1][:4] == [0, 1, 0, 0] and len(seqs[1]) == 60
    assert seqs[2] == [0] * 60
    assert seqs[3][:3] == [0, 2, 1]


def test_classifier_beats_majority(spark):
    row = messages.train_spam_classifier(spark, data_dir("sf0.1")).first()
    assert row.accuracy > row.majority_accuracy
    assert 0.25 < row.n_test / (row.n_train + row.n_test) < 0.35
