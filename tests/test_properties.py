"""Property tests of the code formats against plain Python statements of them."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertally.functions.codes import branch_code, cabinet_code, phone_rest


def _cabinet(code: str | None) -> str | None:
    if code is None:
        return None
    rest = code.split("-", 1)[1] if "-" in code else code
    return rest.strip(" ").replace('"', "&#34;")


def _branch(n: int | None) -> str | None:
    if n is None:
        return None
    return ("0000" if len(str(n)) == 1 else "000") + str(n)


CODE_TEXT = st.text(alphabet=st.sampled_from(list('AB-K "W3 0é\t')), max_size=12)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), CODE_TEXT), min_size=1, max_size=60))
def test_cabinet_code(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    assert [r[0] for r in df.select(cabinet_code(F.col("code"))).collect()] == [_cabinet(c) for c in codes]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-9999, max_value=99999)), min_size=1, max_size=60))
def test_branch_code(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n int")
    assert [r[0] for r in df.select(branch_code(F.col("n"))).collect()] == [_branch(n) for n in numbers]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=60))
def test_phone_rest(spark, phones):
    df = spark.createDataFrame([(p,) for p in phones], "p string")
    want = [None if p is None else p[3:23] for p in phones]
    assert [r[0] for r in df.select(phone_rest(F.col("p"))).collect()] == want


ORDER_ROW = st.tuples(st.integers(min_value=1, max_value=6),
                      st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
                      st.sampled_from(["AO", "OO", "D"]))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(ORDER_ROW, min_size=1, max_size=6), min_size=1, max_size=3), st.data())
def test_upsert_matches_brute_force(spark, batches, data):
    import datetime as dt
    import tempfile

    from frames import make
    from ordertally.streaming.upsert import merge_web_orders, read_current_orders

    def row(order_id, day, status):
        when = None if day is None else dt.datetime(2018, 1, 1) + dt.timedelta(days=day)
        return dict(order_id=order_id, user_id=1, order_status=status, create_date=dt.datetime(2018, 1, 1),
                    update_date=when)

    target = tempfile.mkdtemp(prefix="upsert-") + "/orders"
    applied = []
    for batch_id, batch in enumerate(batches):
        merge_web_orders(target, make(spark, "web_order", [row(*r) for r in batch]), batch_id)
        applied.append((batch_id, batch))
    replay = data.draw(st.integers(min_value=0, max_value=len(batches) - 1))
    merge_web_orders(target, make(spark, "web_order", [row(*r) for r in batches[replay]]), replay)
    got = {r["order_id"]: (r["update_date"], r["order_status"]) for r in read_current_orders(spark, target).collect()}
    best: dict = {}
    for batch_id, batch in applied:
        for order_id, day, status in batch:
            key = (day is not None, -1 if day is None else day, batch_id)
            if order_id not in best or key > best[order_id][0]:
                best[order_id] = (key, day, status, {status})
            elif key == best[order_id][0]:
                best[order_id][3].add(status)  # tied within one batch: either row may win
    assert set(got) == set(best)
    for order_id, (_, day, _, statuses) in best.items():
        when = None if day is None else dt.datetime(2018, 1, 1) + dt.timedelta(days=day)
        assert got[order_id][0] == when and got[order_id][1] in statuses
