"""Value coercion and contract checks on odd rows built here."""

from pyspark.sql import functions as F

from claimlake.functions.clean import v_bool, v_id, v_int, v_str
from claimlake.operators import transfers


def test_loose_values(spark):
    docs = ['{"x": 3.7}', '{"x": "3.7"}', '{"x": " 12 "}', '{"x": ""}', '{"x": null}', '{}', '{"x": true}',
            '{"x": "Yes"}', '{"x": 10000015.0}']
    df = spark.createDataFrame([(d,) for d in docs], "d string").select(
        F.try_variant_get(F.parse_json("d"), "$.x", "variant").alias("x"))
    got = df.select(v_int("x").alias("i"), v_str("x").alias("s"), v_id("x").alias("id"), v_bool("x").alias("b")).collect()
    assert [r.i for r in got] == [3, None, 12, None, None, None, 1, None, 10000015]
    assert [r.s for r in got][:5] == ["3.7", "3.7", "12", None, None]
    assert [r.id for r in got][8] == "10000015"
    assert [r.b for r in got][6:8] == [True, True]


def test_result_contract_first_failure(spark):
    rows = [(" t1 ", "m1", "u", "b", "completed", 1, 0, "x" * 600),
            ("  ", "m1", "u", "b", "completed", 1, 0, None),
            ("t", "m", "u", "b", "done", 1, 0, None),
            ("t", "m", "u", "b", "failed", -1, -1, None)]
    df = spark.createDataFrame(rows, "trace_id string, media_id string, attachment_url string, blob_path string, "
                                     "status string, bytes_downloaded long, retry_count int, error_message string")
    got = transfers.check_contract(df).collect()
    assert [r.reason for r in got] == [None, "blank_trace_id", "bad_status", "negative_bytes"]
    assert got[0].trace_id == "t1" and len(got[0].error_message) == 500 and got[0].error_message.endswith("...")
    assert got[1].trace_id == "  "
