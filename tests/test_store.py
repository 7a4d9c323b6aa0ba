import random
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from quayside.sources.scratch import materialize, create_scratch_folder, scratch_scope
from quayside.sources.store import MAX_LAYERS, NoSuchTableError, Store
from tests.helpers import at, sort_rows, rows, count_rows_on_disk


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def create_df(store, *records):
    return store.spark.createDataFrame(records, "part int, key string, amount int")


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    with store.change("first") as txn:
        txn.replace("a", create_df(store, (1, "x", 1)))
    with pytest.raises(ZeroDivisionError), store.change("second") as txn:
        txn.replace("a", create_df(store, (1, "x", 2)))
        txn.append("b", create_df(store, (1, "x", 2)))
        raise ZeroDivisionError
    reopened = Store(spark, store.path)
    assert (reopened.tables, rows(reopened.read("a"))) == (["a"], [(1, "x", 1)])
    assert reopened.has_applied("first") and not reopened.has_applied("second")
    with pytest.raises(NoSuchTableError):
        reopened.read("b")


def test_upsert_writes_only_incoming_rows(store, tmp_path):
    with store.change() as txn:
        txn.append("a", create_df(store, (1, "x", 1), (1, "y", 1), (2, "z", 1)))
    (base_folder,) = store.folders("a")
    with store.change() as txn:
        txn.upsert(
            "a", create_df(store, (1, "x", 2), (1, "x", 3), (3, "w", 2)), ["key"]
        )
    assert rows(store.read("a")) == [
        (1, "x", 2),
        (1, "x", 3),
        (1, "y", 1),
        (2, "z", 1),
        (3, "w", 2),
    ]
    assert base_folder in store.folders("a") and count_rows_on_disk(tmp_path) == 6
    with pytest.raises(ValueError, match="read it through the store"):
        store.location("a")


def test_table_can_start_empty_and_become_empty(store):
    with store.change() as txn:
        txn.replace("a", create_df(store), "part")
        txn.upsert("a", create_df(store, (1, "x", 1)), ["key"])
    assert rows(store.read("a")) == [(1, "x", 1)]
    with store.change() as txn:
        txn.upsert(
            "a", create_df(store), ["key"], removed=create_df(store, (1, "x", 1))
        )
    assert (store.read("a").columns, rows(store.read("a"))) == (
        ["part", "key", "amount"],
        [],
    )


def test_small_commits_are_compacted_without_rewriting_large_table(
    spark, store, tmp_path
):
    def make_range_df(start, stop, step):
        return spark.range(start, stop, numPartitions=1).selectExpr(
            "id", f"{step} AS step", "int(id % 2) AS part"
        )

    expected = dict.fromkeys(range(50_000), -1)
    with store.change() as txn:
        txn.replace("keyed", make_range_df(0, len(expected), -1))
    for step in range(3 * MAX_LAYERS):
        start, deleted_id = step * 7 % 20, (
            20 + step * 3 % 11 if step % 2 else 100 + step
        )
        with store.change() as txn:
            txn.upsert(
                "keyed",
                make_range_df(start, start + 9, step),
                ["id"],
                removed=make_range_df(deleted_id, deleted_id + 1, step),
            )
            txn.append("log", make_range_df(step, step + 1, step), "part")
        expected.pop(deleted_id, None)
        expected |= dict.fromkeys(range(start, start + 9), step)
        assert len(store.folders("keyed")) <= MAX_LAYERS
        assert (
            len({Path(partition).parent for partition in store.folders("log")})
            <= MAX_LAYERS
        )
    reopened = Store(spark, store.path)
    assert rows(reopened.read("keyed"), "id", "step") == sorted(expected.items())
    assert rows(reopened.read("log")) == [
        (step, step, step % 2) for step in range(3 * MAX_LAYERS)
    ]
    assert count_rows_on_disk(tmp_path) < 51_000


def test_superseded_data_is_listed_but_not_deleted(store, tmp_path):
    (tmp_path / "a store" / "1-owners-notes").mkdir(parents=True)
    locations = []
    for amount in (1, 2):
        with store.change() as txn:
            txn.replace("a", create_df(store, (1, "x", amount)))
        locations.append(store.location("a"))
    assert [rows(store.spark.read.parquet(location)) for location in locations] == [
        [(1, "x", 1)],
        [(1, "x", 2)],
    ]
    assert store.superseded_folders() == [locations[0].removesuffix("/a")]


def test_concurrent_writer_is_rejected(spark, store):
    concurrent_store = Store(spark, store.path)
    with store.change() as txn:
        txn.replace("a", create_df(store, (1, "x", 1)))
    with pytest.raises(FileExistsError), concurrent_store.change() as txn:
        txn.replace("a", create_df(store, (1, "x", 2)))
    assert rows(Store(spark, store.path).read("a")) == [(1, "x", 1)]


def test_csv_round_trip_is_lossless(store):
    rng = random.Random(13)
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "\xa0",
        "#",
        "007",
        "厨😀",
        "NULL",
        "\\N",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(2000)),
    ]
    amounts = [
        None,
        1e7,
        18533429.88,
        *(rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 40) for _ in texts),
    ]
    records = [
        (text, amount, at("2021-03-14 02:30:00"), text)
        for text, amount in zip(texts, amounts)
    ]
    source_df = store.spark.createDataFrame(
        records, "first string, amount double, moment timestamp_ntz, last string"
    )
    with store.change() as txn:
        txn.replace("a", source_df, fmt="csv")
    assert rows(store.read("a")) == sort_rows(records)
    assert (
        store.spark.read.text(store.location("a"))
        .filter("value RLIKE ',(10000000.0|18533429.88),'")
        .count()
        == 2
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "batch"))
        assert scoped_dir.is_dir() and scoped_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_dir.exists()
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "batch")


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    first, second = (Path(create_scratch_folder(session, "batch")) for _ in range(2))
    assert (
        first != second
        and first.parent == second.parent
        and first.parent.parent == tmp_path
    )
