"""Vendor orders of submissions that are made up for the test."""

import json

from claimlake.operators import forms

BASE = ("assignment_id bigint, project_id string, date_assigned timestamp, assignor_email string, "
        "customer_first_name string, customer_last_name string")
IMAGE = "assignment_id bigint, question_key string, url string, group_pos int, question_pos int, display_order int"


def test_order_holds_images_sections_and_lengths(spark):
    schema = BASE + "".join(f", {c} {forms.column_type(c)}" for c in forms.CABINET_COLUMNS)
    answers = {"full_height_cabinets_damaged": True, "num_damaged_full_height_boxes": 2, "full_height_cabinets_lf": 9,
               "full_height_face_frames_doors_drawers_available": " Yes ", "island_counter_type": "Granite",
               "lower_face_frames_doors_drawers_available": "some", "damage_description": "Leak"}
    rows = [(1, "77", None, "a@example.com", "Ann", None, *[answers.get(c) for c in forms.CABINET_COLUMNS]),
            (2, None, None, None, None, None, *[None] * len(forms.CABINET_COLUMNS))]
    images = [(1, "island_cabinet_box", "u3", 2, 0, 1), (1, "overview_photos", "u2", 0, 1, 2),
              (1, "overview_photos", "u1", 0, 1, 1), (1, "selfie", "u4", 0, 0, 1), (1, "lower_cabinet_box", None, 0, 0, 1)]
    out = forms.vendor_orders(spark.createDataFrame(rows, schema), spark.createDataFrame(images, IMAGE), "C1", "S1")
    full, empty = [json.loads(r.payload) for r in out.orderBy("assignment_id").collect()]
    assert full["images"] == [{"image_type": "overview", "url": "u1"}, {"image_type": "overview", "url": "u2"},
                              {"image_type": "isl_overview", "url": "u3"}]
    assert (full["insured"]["name"], full["adjuster"]["email"], full["carrier_id"]) == ("Ann", "a@example.com", "C1")
    assert (full["integration_test_id"], full["claim_number"], full["loss_date"]) == ("1", "77", None)
    specs = full["cabinet_repair_specs"]
    assert {k: v for k, v in specs.items() if k.startswith("full_height")} == {
        "full_height_cabinets_damaged": True, "full_height_pantry_cabinets_damaged_count": 2,
        "full_height_pantry_cabinets_detached": False, "full_height_frames_doors_drawers_available": "yes",
        "full_height_frames_doors_drawers_damaged": False, "full_height_end_panels_damaged": False}
    assert specs["lower_faces_frames_doors_drawers_available"] == "no" and len(specs) == 28
    assert specs["upper_faces_frames_doors_drawers_available"] == "No"
    assert full["opinion_replacement_value_specs"]["full_height_cabinets_linear_ft"] == 9
    assert empty["images"] == [] and empty["insured"]["name"] == "" and empty["claim_number"] == ""
