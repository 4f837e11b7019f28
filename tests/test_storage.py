"""Tests that persisted results stay consistent across failures and reruns."""

import pytest

from namebridge.operators.index import BlockingIndex
from namebridge.queries import maintenance, maintenance_sql, thresholds
from namebridge.sources.stages import Stages, fingerprint
from namebridge.sources.versions import Version, Versions
from tests.helpers import (
    assert_equals_sql,
    assert_rows_equal,
    frame,
    collect_rows,
    write_tables,
)
from tests.odd_rows import NOON

COMPANY_SCHEMA = "company_id bigint, name string"
STATE_SCHEMA = "key bigint, time bigint, value string"


class SimulatedFailure(Exception):
    pass


def test_current_raises_when_no_version_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Versions(spark, f"{tmp_path}/missing").current()


def test_failed_build_keeps_previous_index_and_retry_replaces_it(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    original_write_table = Version.write_table
    original_index = BlockingIndex.build(
        frame(spark, [(1, "a b"), (2, "a c")], COMPANY_SCHEMA), path
    )
    updated_df = frame(spark, [(3, "d b"), (4, "d c")], COMPANY_SCHEMA)

    def fail_on_index_write(version, name, df):
        if name == "index":
            raise SimulatedFailure
        return original_write_table(version, name, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Version, "write_table", fail_on_index_write)
        BlockingIndex.build(updated_df, path)
    assert_rows_equal(
        BlockingIndex.load(spark, path).companies.frame, [(1, "a b"), (2, "a c")]
    )

    BlockingIndex.build(updated_df, path)
    assert_rows_equal(
        BlockingIndex.load(spark, path).vectors.frame,
        [(3, " d ", 1.0), (4, " d ", 1.0)],
    )
    assert_rows_equal(original_index.vectors.frame, [(1, " a ", 1.0), (2, " a ", 1.0)])


def test_latest_version_lookup_avoids_listing_and_tolerates_invalid_pointer(
    spark, tmp_path, monkeypatch
):
    store = Versions(spark, str(tmp_path))

    def fail_on_listing(self):
        yield pytest.fail("The versions were listed.")

    for number in range(50):
        with store.publish() as version:
            version.manifest["number"] = number
        monkeypatch.setattr(Versions, "_newest_first", fail_on_listing)
    assert store.current().manifest == {"number": 49}
    monkeypatch.undo()
    (tmp_path / "_newest").write_text("v0000000051-0123abcd")
    assert store.current().manifest == {"number": 49}


def test_partially_written_stage_is_recomputed(spark, tmp_path):
    stages = Stages(spark, str(tmp_path)).given("inputs")

    def write_and_fail(version):
        version.write_table("numbers", spark.range(2))
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        stages.run("numbers", write_and_fail)
    stages.table("numbers", lambda: spark.range(3))
    stages.table("numbers", lambda: spark.range(4))
    stages.given("another setting").table("numbers", lambda: spark.range(5))
    assert [(entry["row_count"], entry["reused"]) for entry in stages.log] == [
        (3, False),
        (3, True),
        (5, False),
    ]


def test_fingerprint_depends_on_content_not_row_order(spark):
    tables = (
        [(1, None), (2, 5)],
        [(2, 5), (1, None)],
        [(None, 1), (2, 5)],
        [(1, 5), (2, None)],
        [],
    )
    original, reordered, *others = (
        fingerprint(frame(spark, rows, "a bigint, b bigint")) for rows in tables
    )
    assert original == reordered and len({original, *others}) == 4


@pytest.mark.parametrize(
    "job, sql",
    [
        (maintenance.apply_company_changes, maintenance_sql.CHANGED_REGISTER),
        (maintenance.refresh_blocking_index, maintenance_sql.REFRESHED_VECTORS),
        (maintenance.relink_after_changes, maintenance_sql.CHANGED_LINKS),
        (maintenance.merge_feed_links, maintenance_sql.MERGED_LINKS),
    ],
    ids=["register", "index", "relinking", "feed"],
)
def test_maintenance_jobs_are_idempotent(spark, data_dir, tmp_path, job, sql):
    job(spark, data_dir, str(tmp_path))
    assert_equals_sql(job(spark, data_dir, str(tmp_path)), sql, data_dir)


def test_small_merge_does_not_rewrite_base_table(spark, tmp_path):
    companies = [(company_id, "Zelmor") for company_id in range(100)]
    tables_dir = write_tables(
        tmp_path, companies=companies, company_changes=[(1, 5, "delete", None, NOON)]
    )
    assert (
        maintenance.apply_company_changes(spark, tables_dir, tables_dir).count() == 99
    )
    parts = Versions(spark, f"{tables_dir}/company_states").current().manifest["parts"]
    assert [part["rows"] for part in parts] == [100, 1]


def test_best_threshold_is_saved_to_configured_work_dir(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.namebridge.workDir", str(tmp_path))
    [(_, threshold, *_)] = collect_rows(thresholds.best_threshold(session, data_dir))
    assert thresholds.load_threshold(spark, str(tmp_path)) == threshold
