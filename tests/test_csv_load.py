"""The whole load from CSV files: a small scenario with made-up customers, and files that must fail."""

import datetime as dt

import pytest

from dimsmith.plans import jobs
from dimsmith.session import new_run_dir
from dimsmith.sources.store import DimensionStore
from dimsmith.operators.keys import KeyViolation

SNAPSHOT_COLUMNS = "customer_id,name,email,city,created_at,updated_at"
CHANGE_COLUMNS = "customer_id,name,email,city,op,change_ts,created_at,updated_at,change_seq,source_file"
FIRST, SECOND = "customers_cdc_1.csv", "customers_cdc_2.csv"
CHANGES = {
    FIRST: [
        (2, "U", "01-15 10:30"), (5, "U", "01-15 11:00"), (8, "U", "01-15 12:15"),
        (21, "I", "01-15 14:00"), (22, "I", "01-15 14:30"), (3, "D", "01-15 15:00"),
    ],
    SECOND: [
        (10, "U", "01-20 09:00"), (14, "U", "01-20 10:30"), (21, "U", "01-20 11:00"), (23, "I", "01-20 12:00"),
        (24, "I", "01-20 13:00"), (25, "I", "01-20 13:30"), (11, "D", "01-20 14:00"), (17, "D", "01-20 15:00"),
    ],
}


def seeded_at(key):
    return dt.datetime(2024, 1, 1, 9) + dt.timedelta(minutes=15 * (key - 1))


def name_of(key):
    return f'"Customer\n""{key}"", the"'


@pytest.fixture
def delivered(tmp_path):
    """The folder of a delivery; every name holds a line break, quotes and a comma."""
    rows = [f"{k},{name_of(k)},c{k}@x,Town,{seeded_at(k)},{seeded_at(k)}" for k in range(1, 21)]
    (tmp_path / "export.csv").write_text("\n".join([SNAPSHOT_COLUMNS, *rows]) + "\n")
    (tmp_path / "changes").mkdir()
    sequence = 0
    for file, changes in CHANGES.items():
        lines = [CHANGE_COLUMNS]
        for key, op, at in changes:
            sequence += 1
            created = seeded_at(key) if key < 21 else "2024-01-15 14:00:00"
            city = "Town" if op == "D" else f"Port {sequence}"
            lines.append(f"{key},{name_of(key)},c{key}@x,{city},{op},2024-{at}:00,{created},2024-{at}:00,{sequence},{file}")
        (tmp_path / "changes" / file).write_text("\n".join(lines) + "\n")
    (tmp_path / "changes" / "notes.csv").write_text("not a change file\n")
    return tmp_path


def load(spark, folder):
    store = DimensionStore(spark, new_run_dir(spark, "csv-load"))
    return store, lambda: jobs.load_csv(store, str(folder / "export.csv"), str(folder / "changes"))


def test_both_files_as_one_batch(spark, delivered):
    store, run = load(spark, delivered)
    run()
    type1 = {r.customer_id: r for r in store.read("type1").collect()}
    type2 = {r.surrogate_id: r for r in store.read("type2").collect()}
    assert sorted(type1) == [k for k in range(1, 26) if k not in (3, 11, 17)]
    assert type1[4].name == 'Customer\n"4", the'
    assert len(type2) == 30 and sum(r.is_current for r in type2.values()) == 22
    opened = {i: type2[i].customer_id for i in range(21, 31)}
    assert opened == dict(zip(range(21, 31), [2, 5, 8, 10, 14, 21, 22, 23, 24, 25], strict=True))
    assert {i for i, r in type2.items() if not r.is_current} == {2, 3, 5, 8, 10, 11, 14, 17}
    (only,) = [r for r in type2.values() if r.customer_id == 21]
    assert (only.effective_from, only.created_at) == (dt.datetime(2024, 1, 20, 11), dt.datetime(2024, 1, 15, 14))


def test_one_file_after_the_other(spark, delivered):
    from dimsmith.sources.tables import read_change_csv, read_snapshot_csv

    store = DimensionStore(spark, new_run_dir(spark, "csv-by-file"))
    jobs.seed(store, read_snapshot_csv(spark, str(delivered / "export.csv"), line_breaks=True))
    feed = read_change_csv(spark, str(delivered / "changes"), with_log_columns=True, line_breaks=True)
    assert jobs.apply_by_file(store, feed, "type1", files_per_run=1).count() == 22
    versions = jobs.apply_by_file(store, feed, "type2", files_per_run=1)
    assert (versions.count(), versions.filter("is_current").count()) == (31, 22)
    assert versions.filter("customer_id = 21").count() == 2


def test_several_tasks_share_a_file_with_line_breaks(spark, tmp_path):
    from dimsmith.sources.tables import read_snapshot_csv

    # Made-up names: line breaks, quotes, commas, blanks, and one text longer than several blocks.
    names = [('a\n"b",\n\n c ' if k % 3 else " x\r\ny\r") * (1 + k % 5) for k in range(400)] + ["long\n" * 3000, "", None]
    rows = [(k, n, f"c{k}") for k, n in enumerate(names)]
    text = "".join(
        "%d,%s,%s,Town,2024-01-01 09:00:00.000001,2024-01-01 09:00:00\n"
        % (k, "NULL" if n is None else '"' + n.replace('"', '""') + '"', mail) for k, n, mail in rows
    )
    (tmp_path / "export.csv").write_bytes(f"{SNAPSHOT_COLUMNS}\n{text}".encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = read_snapshot_csv(spark, str(tmp_path / "export.csv"), line_breaks=True, null="NULL")
        assert found.rdd.getNumPartitions() > 4
        assert sorted((r.customer_id, r.name, r.email) for r in found.collect()) == rows
        assert {r.created_at for r in found.collect()} == {dt.datetime(2024, 1, 1, 9, 0, 0, 1)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize(
    "old, new, error",
    [("name,email,city", "city,email,name", "CSV header"), ("2024-01-20 09:00:00", "yesterday", "MALFORMED"), ("24,", ",", "NULL")],
)
def test_a_bad_file_writes_nothing(spark, delivered, old, new, error):
    file = delivered / "changes" / SECOND
    text = file.read_text()
    file.write_text(text.replace(old, new, 1) if old != "24," else text.replace("\n24,", "\n,", 1))
    store, run = load(spark, delivered)
    with pytest.raises(KeyViolation if error == "NULL" else Exception, match=error):
        run()
    assert store.latest() is None and DimensionStore(spark, store.root).latest() is None
