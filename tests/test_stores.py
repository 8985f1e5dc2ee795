"""Loading items into external stores that fail, and loading them again."""

from __future__ import annotations

import datetime as dt

import pytest
import stores as test_stores
from stores import FolderStore

from tripwright.plans import daily
from tripwright.sources import stores


@pytest.fixture(scope="module", autouse=True)
def store_in_tasks(spark):
    spark.sparkContext.addPyFile(test_stores.__file__)


DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def items_of(spark, rows):
    return spark.createDataFrame(rows, "run_date date, vendorid int, total_amount double, id string")


def texts(rows):
    names = ("run_date", "vendorid", "total_amount", "id")
    return {tuple(sorted((n, str(v)) for n, v in zip(names, row))) for row in rows}


def test_a_store_that_fails_ends_with_one_item_for_each_key(spark, scratch):
    # The ids repeat across dates and are no key.
    rows = [(day, vendor, vendor / 4, "102") for day in DAYS for vendor in range(1, 8)]
    store = FolderStore(f"{scratch}/store", "vendorid", failures=3, leftovers=2)
    stores.load_items(items_of(spark, rows), store, "vendorid", DAYS, batch_items=3, pause=0.01)
    assert store.items() == texts(rows)
    stores.load_items(items_of(spark, rows), store, "vendorid", DAYS, batch_items=3, pause=0.01)
    assert store.items() == texts(rows)


def test_items_no_longer_due_leave_and_other_dates_stay(spark, scratch):
    store = FolderStore(f"{scratch}/store", "vendorid")
    old = [(day, vendor, 1.0, "1") for day in DAYS for vendor in (1, 2)]
    stores.load_items(items_of(spark, old), store, "vendorid", DAYS)
    new = [(DAYS[1], 2, 5.0, "2"), (DAYS[1], 3, None, "3")]
    stores.load_items(items_of(spark, new), store, "vendorid", DAYS[1:])
    assert store.items() == texts(old[:2] + new)


def test_a_load_that_gave_up_is_completed_by_the_next(spark, scratch):
    rows = [(day, vendor, 1.0, "1") for day in DAYS for vendor in (1, 2, 3, 4)]
    store = FolderStore(f"{scratch}/store", "vendorid", failures=stores.ATTEMPTS * len(DAYS))
    with pytest.raises(Exception, match="the store went away"):
        stores.load_items(items_of(spark, rows), store, "vendorid", DAYS, pause=0.01)
    assert store.items() < texts(rows)
    stores.load_items(items_of(spark, rows), FolderStore(f"{scratch}/store", "vendorid"), "vendorid", DAYS)
    assert store.items() == texts(rows)


def test_both_stores_hold_the_daily_items(spark, sf001, scratch):
    vendors, zones = FolderStore(f"{scratch}/vendors", "vendorid"), FolderStore(f"{scratch}/zones", "location")
    daily.load_item_stores(spark, sf001, vendors, zones, "2024-01-27", "2024-01-28")
    due = [r for d in ("2024-01-27", "2024-01-28") for r in daily.zone_activity_items(spark, sf001, d).collect()]
    assert due and zones.items() == {tuple(sorted((k, str(v)) for k, v in r.asDict().items())) for r in due}
    assert len(vendors.items()) == sum(daily.vendor_revenue_items(spark, sf001, d).count() for d in ("2024-01-27", "2024-01-28"))
