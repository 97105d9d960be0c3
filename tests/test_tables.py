"""Named tables: create, save and read back, overwrite on rerun, drop."""

from __future__ import annotations

import os
import tempfile

import pytest

from starledger import session
from starledger.sources.schemas import SCHEMAS
from starledger.sources.tables import TableStore, scan


def test_create_save_overwrite_and_drop(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, "store_test", root)
    empty = store.create("managers_copy", SCHEMAS["managers"])
    assert empty.count() == 0 and empty.schema == SCHEMAS["managers"]
    managers = scan(spark, sf001, "managers")
    saved = store.save(managers, "managers_copy")
    assert saved.count() == managers.count()
    again = store.save(managers, "managers_copy")       # a rerun replaces, never appends
    assert again.count() == managers.count()
    assert store.exists("managers_copy")
    assert saved.count() == managers.count()            # and leaves the table before readable
    (last,) = {os.path.dirname(f) for f in again.inputFiles()}
    store.drop("managers_copy")
    assert not store.exists("managers_copy")
    assert not os.path.exists(last.removeprefix("file:").replace("///", "/"))


def test_drop_refuses_tables_this_run_did_not_write(spark):
    store = TableStore(spark, "store_test_other", tempfile.mkdtemp(prefix="store-"))
    with pytest.raises(ValueError):
        store.drop("somebody_elses_table")


def test_raw_tables_are_read_under_the_declared_schema(spark, sf001):
    for name, schema in SCHEMAS.items():
        assert scan(spark, sf001, name).schema == schema


def test_a_local_session_without_a_shared_folder_gets_its_own(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_KEY", "spark.made.up.setting")
    folder = session.shared_dir(spark)
    assert folder and session.shared_dir(spark) == folder
    assert session.scratch_dir(spark, "job").startswith(folder)
