"""Every query with reference SQL returns exactly the rows of that SQL (as a multiset)."""

import pytest

from dimsmith.plans import warehouse as w
from dimsmith.plans.warehouse_sql import BY_QUERY

from compare import diff, duck, rows_of_duck, rows_of_spark, same_multiset

FUNCS = {name: getattr(w, "key_violations_current" if name == "key_violations" else name) for name in BY_QUERY}


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_reference_sql(spark, name, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got_df = FUNCS[name](spark, root)
    cols = got_df.columns
    got = rows_of_spark(got_df, cols)
    want = rows_of_duck(duck(root), BY_QUERY[name], cols)
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize(
    "name, order",
    [("sort_by_key", ["customer_id"]), ("sort_history", ["customer_id", "effective_from"]), ("sort_changes", ["change_ts"])],
)
def test_listings_come_in_order(spark, sf01, name, order):
    rows = [tuple((r[c] is None, r[c]) for c in order) for r in FUNCS[name](spark, sf01).collect()]
    assert len(rows) > 1_000 and all(a[i][0] < b[i][0] or a[i] == b[i] or (not b[i][0] and a[i][1] <= b[i][1])
                                     for a, b in zip(rows, rows[1:]) for i in [first_difference(a, b)])


def first_difference(a: tuple, b: tuple) -> int:
    """Place of the first column in which two rows differ, or the last one."""
    return next((i for i in range(len(a)) if a[i] != b[i]), len(a) - 1)
