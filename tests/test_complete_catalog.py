"""A stopped catalogue fetch is completed stage by stage, without asking twice."""

import json

import pytest
from pyspark.sql import functions as F

from encore.plans.enrich import complete_catalog
from encore.schemas import CATALOG_RESPONSES, PLAYS
from encore.sources.enrich import RESPONSE_SCHEMA, response_table


@pytest.fixture
def source(spark, tmp_path):
    """Made-up plays of 120 tracks; one response of an earlier fetch answers two of them, one with null."""
    plays = [{"ts": "2024-01-01T00:00:00Z", "username": "u", "ms_played": 1, "track_uri": f"svc:track:t{i:03d}", "source_file": "f"}
             for i in range(120)]
    spark.createDataFrame(plays, PLAYS).write.parquet(f"{tmp_path}/plays.parquet")
    body = json.dumps({"tracks": [{"id": "t000", "album": {"id": "old"}, "artists": [{"id": "A"}, {"id": None}]}, None]})
    rows = [(1, "tracks", "t000,t001", None, 200, body), (2, "tracks", "t002", None, 503, "{}")]
    spark.createDataFrame(rows, CATALOG_RESPONSES).write.parquet(f"{tmp_path}/catalog_responses.parquet")
    return str(tmp_path)


def _service(stop_after=None):
    """A made-up service: track i is on album i // 10, by artist a or A; the album b3 is unknown. It breaks off on request."""
    waves = []

    def send(requests):
        if len(waves) == stop_after:
            raise ConnectionError("stopped")
        waves.append(requests.select("endpoint", "ids").collect())
        rows = []
        for endpoint, ids in waves[-1]:
            records = [{"id": i} for i in ids]
            if endpoint == "tracks":
                records = [{"id": i, "album": {"id": f"b{int(i[1:]) // 10}"}, "artists": [{"id": "aA"[int(i[1:]) % 2]}]} for i in ids]
            field = endpoint.replace("-", "_")
            rows.append((hash(ids[0]) % 10 ** 9, endpoint, ",".join(ids), None, 200,
                         json.dumps({field: [None if r["id"] == "b3" else r for r in records]})))
        return requests.sparkSession.createDataFrame(rows, RESPONSE_SCHEMA)
    send.waves = waves
    return send


def test_fetch_goes_on_from_tracks_and_keeps_a_stopped_run(spark, source, tmp_path):
    path = str(tmp_path / "responses")
    with pytest.raises(ConnectionError):
        complete_catalog(spark, source, _service(stop_after=1), path, wave_requests=1)
    kept = response_table(spark, path).collect()
    assert [len(r.requested_ids.split(",")) for r in kept] == [50]

    service = _service()
    got = {r.endpoint: tuple(r)[1:] for r in complete_catalog(spark, source, service, path).collect()}
    assert got == {"tracks": (120, 52, 68, 2, 119), "albums": (13, 0, 13, 1, 12), "artists": (2, 0, 2, 1, 2),
                   "audio-features": (119, 0, 119, 2, 119)}
    asked = [i for wave in service.waves for endpoint, ids in wave if endpoint == "tracks" for i in ids]
    assert len(asked) == 68 and not set(asked) & {"t000", "t001", *kept[0].requested_ids.split(",")}

    service = _service()
    got = complete_catalog(spark, source, service, path)
    assert not service.waves and got.agg(F.sum("requests"), F.sum("requested")).first() == (0, 0)
