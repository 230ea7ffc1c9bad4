import pytest

from fleetmetrics.plans import erasure
from fleetmetrics.plans.erasure import (
    CustomerStore,
    ErasureResult,
    find_closed_accounts,
)
from tests.comparison import rows
from tests.made_up import make_dataframe, make_rental

USER_ACTIVE_FLAGS = [
    ("closed", 0),
    ("closed", 0),
    ("unsure", 0),
    ("unsure", None),
    ("idle", 0),
    (None, 0),
]
USER_SPEND = [
    ("closed", 1.0),
    ("closed", 2.0),
    ("Closed", 4.0),
    ("unsure", 8.0),
    (None, 16.0),
]


@pytest.fixture
def users(spark):
    return make_dataframe(
        spark,
        "users",
        [
            {"user_id": user_id, "is_active": flag}
            for user_id, flag in USER_ACTIVE_FLAGS
        ],
    )


@pytest.fixture
def store(spark, users, tmp_path) -> CustomerStore:
    records = [
        make_rental(amount=amount, user_id=user_id) for user_id, amount in USER_SPEND
    ]
    store = CustomerStore(spark, tmp_path)
    store.load(make_dataframe(spark, "rental_transactions", records), users)
    return store


def test_erasure_recovers_from_failure_and_leaves_no_stale_copy(
    store, users, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "user_metrics", lambda *tables: 1 / 0)
        store.erase(find_closed_accounts(users))
    assert store.read("users").count() == len(USER_ACTIVE_FLAGS)

    assert store.erase(find_closed_accounts(users)) == ErasureResult(2, 3, 2, [])
    assert store.erase(find_closed_accounts(users)) == ErasureResult(0, 0, 0, [])
    assert len(list(tmp_path.iterdir())) == 1
    assert rows(store.read("users"), "user_id") == [(None,), ("unsure",), ("unsure",)]
    spend = rows(store.read("user_metrics"), "user_id", "user_total_spent")
    assert spend == [(None, 19.0), ("Closed", 4.0), ("unsure", 8.0), ("unsure", 8.0)]


def test_copy_from_another_run_is_reported_but_not_deleted(
    spark, store, users, tmp_path
):
    (previous_run_dir,) = tmp_path.iterdir()
    result = CustomerStore(spark, tmp_path).erase(find_closed_accounts(users))
    assert (
        result.earlier_copies == [f"file:{previous_run_dir}"]
        and previous_run_dir.exists()
    )
