"""Rolling counter growth, consumer stalls and video matches against plain-Python versions, on made-up rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from claimlake.operators import enrich

START = datetime(2025, 5, 1, 22, tzinfo=timezone.utc)


def test_video_events_without_a_session_succeed(spark):
    events = spark.createDataFrame([(0, 1, "VIDEO_COLLABORATION_COMPLETED", "7"), (0, 2, "VIDEO_COLLABORATION_INVITE_SENT", "8"),
                                    (0, 3, "VIDEO_COLLABORATION_INVITE_SENT", "9"), (0, 4, "PROJECT_CREATED", "7"),
                                    (0, 5, "VIDEO_COLLABORATION_COMPLETED", "7")], "partition int, offset long, event_type string, project_id string")
    videos = spark.createDataFrame([("7", 70, "C", 1, 2, 3, "9"), ("8", None, "D", 1, 2, 3, "9")],
                                   "project_id string, video_collaboration_id long, claim_number string, session_count long, "
                                   "number_of_videos long, number_of_photos long, total_time_seconds string")
    found = {r.offset: (r.outcome, r.video_collaboration_id, r.claim_number) for r in enrich.enrich_video(events, videos).collect()}
    assert found == {1: ("matched", 70, "C"), 2: ("no_data", None, None), 3: ("no_data", None, None), 5: ("matched", 70, "C")}


def test_text_after_a_json_value_is_no_json(spark):
    from claimlake.functions import json

    texts = ['{"a":1}', '{"a":1}{"b":2}', '{"a":1} junk}', '{"a":1},{"b":2}', '{"a":1}] x}', ' {"a":1}\n', "[1] x", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = df.select("i", json.parse_object("t").isNotNull().alias("object"), json.parse("t").isNotNull().alias("value")).collect()
    assert [r.i for r in found if r.object] == [r.i for r in found if r.value] == [0, 5]
