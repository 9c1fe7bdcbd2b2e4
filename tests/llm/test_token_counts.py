import pytest

from freightlens.llm.token_counts import TokenTotals, deleted, inserted, revised

COUNTED = "source string, lang string, tokenizer string, n_tokens long, n_docs string"


@pytest.fixture
def counted(spark):
    return lambda *rows: spark.createDataFrame([(*r, "clash") for r in rows], COUNTED)


def totals(store):
    return {tuple(r)[:3]: tuple(r)[3:] for r in store.totals().collect()}


def test_batches_add_up_and_count_once(spark, counted, tmp_path):
    store = TokenTotals(spark, str(tmp_path))
    assert totals(store) == {}
    first = inserted(counted(("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, "de", "v1", 7), ("b", None, "v1", None)))
    assert store.commit("1", first)
    assert not store.commit("1", first)
    assert totals(store) == {("a", "en", "v1"): (2, 15), (None, "de", "v1"): (1, 7), ("b", None, "v1"): (1, 0)}
    assert store.commit("2", deleted(counted((None, "de", "v1", 7))))
    assert store.commit("3", revised(counted(("a", "en", "v1", 5)), counted(("a", "en", "v2", 6))))
    assert store.commit("4", inserted(counted()))
    assert totals(store) == {("a", "en", "v1"): (1, 10), ("a", "en", "v2"): (1, 6), ("b", None, "v1"): (1, 0)}


def test_a_batch_stopped_before_its_commit_is_not_counted(spark, counted, tmp_path):
    """Deltas without an entry in the commit log don't count; the batch can run again."""
    store = TokenTotals(spark, str(tmp_path))
    rows = inserted(counted(("a", "en", "v1", 10)))
    record = store.store._record
    store.store._record = lambda *a: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        store.commit("1", rows)
    store.store._record = record
    assert totals(store) == {}
    assert store.commit("1", rows)
    record("batch-1", store.store.latest_path("batch-1"), "1", "")
    assert totals(store) == {("a", "en", "v1"): (1, 10)}
