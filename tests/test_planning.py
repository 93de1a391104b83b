"""The planning jobs on crowded made-up calls, and posts against a search that tries every cell."""

import random
import tempfile
from collections import Counter

import pytest

from calltrail import schema as S
from calltrail.operators.coverage import choose_posts
from calltrail.plans import planning, planning_sql
from tests.conftest import assert_same_rows, duck


def made_up_call(draw):
    opened = draw.choice([0, 1, 604_799, 604_800, 604_801, 1_209_600]) + draw.choice([0, 0, 1, 300_000])
    text = lambda t: f"2024-01-{1 + t // 86400:02}T{t // 3600 % 24:02}:{t // 60 % 60:02}:{t % 60:02}.{draw.choice(['000', '500'])}"
    call = {S.KEY: f"E{draw.randint(1, 9999)}", S.CREATE: text(opened), S.ARRIVAL: draw.choice([None, "soon", text(opened + draw.choice([0, 5, 3599, 3600, 7300]))]),
            S.CLOSED: text(max(0, opened + draw.choice([-9, 5, 3600, 90_000]))), "district": "1", "priority": draw.choice(["1", "01", None]),
            "incident_type_id": draw.choice(["A", "A", "B", "C", None]), "address_x": draw.choice(["1 A ST", "1  a st ", "2 B", "3 C", " ", "n/a", None])}
    return tuple(call.get(c) for c in S.CALL_FIELDS) + (1, None)


@pytest.mark.parametrize("name", ["waiting_time_curve", "followup_call_patterns"])
def test_job_matches_sql_on_crowded_calls(spark, name):
    draw, folder = random.Random(5), tempfile.mkdtemp(prefix="planning-")
    for rows in (60, 0):
        path = f"{folder}/{rows}"
        spark.createDataFrame([made_up_call(draw) for _ in range(rows)], S.LANDED_SCHEMA).coalesce(1).write.parquet(f"{path}/call_events.parquet")
        found = getattr(planning, name)(spark, path).toPandas()
        with duck(path, ["call_events"]) as tables:
            assert_same_rows(found, tables.sql(getattr(planning_sql, f"{name.upper()}_SQL")).df())
        assert bool(len(found)) == bool(rows)


def posts_by_trying_all(cells, posts, reach):
    left, chosen = dict(cells), []
    near = lambda a, b: abs(a[0] - b[0]) <= reach and abs(a[1] - b[1]) <= reach
    while len(chosen) < posts and left:
        gain = {c: sum(n for other, n in left.items() if near(c, other)) for c in cells}
        best = min(cells, key=lambda c: (-gain[c], c))
        chosen.append((*best, gain[best]))
        left = {c: n for c, n in left.items() if not near(c, best)}
    return chosen


@pytest.mark.parametrize("width, posts", [(40, 6), (4, 6), (0, 3)])
def test_posts_cover_most(spark, width, posts):
    draw = random.Random(width)
    cells = Counter((draw.randint(-width, width), draw.randint(0, width)) for _ in range(10 * width))
    rows = spark.createDataFrame([(x, y, n) for (x, y), n in cells.items()], "x long, y long, n long")
    assert choose_posts(rows, posts, 3) == posts_by_trying_all(cells, posts, 3)


def test_post_locations_of_calls(spark, data_root):
    found = planning.unit_post_locations(spark, f"{data_root}/odd").toPandas()
    assert list(found.post) == list(range(1, 11)) and found.covered.is_monotonic_decreasing
    assert found.covered_share.is_monotonic_increasing and found.covered_share.iloc[-1] <= 1
