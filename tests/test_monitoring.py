"""The monitoring jobs on crowded made-up calls: few places, types and days, and distances at the very limits."""

import random
import tempfile

import pytest

from calltrail import schema as S
from calltrail.operators.incidents import _blocks
from calltrail.plans import monitoring, monitoring_sql
from tests.conftest import assert_same_rows, duck

NAMES = ["linked_incident_calls", "concurrent_open_calls", "call_volume_alerts", "fill_missing_places"]


def made_up_call(draw):
    minute, length = draw.choice([0, 0, 10, 29, 30, 31, 59]), draw.choice([0, 1, 1800, 3600, 7200, 400_000, -5])
    opened = draw.randint(0, 70) * 86400 + draw.choice([0, 9, 10, 23]) * 3600 + minute * 60 + draw.choice([0, 0, 1])
    text = lambda t: f"2024-{1 + t // 86400 // 28:02}-{1 + t // 86400 % 28:02}T{t // 3600 % 24:02}:{t // 60 % 60:02}:{t % 60:02}.{draw.choice(['000', '500'])}"
    call = {S.KEY: f"E{draw.randint(1, 900)}", S.CREATE: text(opened), S.CLOSED: text(max(0, opened + length)), "district": draw.choice(["1", "2", "N/A"]),
            "incident_type_id": draw.choice(["A", "A", "B"]), "beat": draw.choice(["7", "8", "N/A", None]), "address_x": draw.choice(["1 A ST", "1  a st ", "2 B", " ", "N/A"]),
            S.LONGITUDE: draw.choice(["-84.5", "-84.505", "-84.5050001", "-84.4950", "-84.51", "0", "x"]), S.LATITUDE: draw.choice(["39.1", "39.105", "39.0999", "39.11", ".0"])}
    for field in draw.sample(sorted(call), draw.choice([0, 0, 0, 1])):
        call[field] = None
    return tuple(call.get(c) for c in S.CALL_FIELDS) + (1, None)


@pytest.fixture(scope="module")
def crowded(spark):
    draw, folder = random.Random(8), tempfile.mkdtemp(prefix="crowded-")
    rows = spark.createDataFrame([made_up_call(draw) for _ in range(1500)], S.LANDED_SCHEMA)
    rows.coalesce(1).write.parquet(f"{folder}/call_events.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_crowded_calls(spark, crowded, name):
    found = getattr(monitoring, name)(spark, crowded).toPandas()
    with duck(crowded, ["call_events"]) as tables:
        assert_same_rows(found, tables.sql(getattr(monitoring_sql, f"{name.upper()}_SQL")).df())
    assert len(found) > 5


def test_neighbouring_cells_meet_in_few_blocks(spark):
    cells = spark.range(-32, 32).select("id", _blocks("id", 1, 1).alias("block")).collect()
    assert len(cells) <= 1.5 * 64
    found = {tuple(row) for row in cells}
    assert all((cell, (cell + step) >> 2) in found for cell in range(-32, 32) for step in (-1, 0, 1))
