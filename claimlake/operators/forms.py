"""Cabinet and mitigation form responses: answers, pivoted submissions, images, reports, payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import urls
from ..functions.clean import v_date_text, v_double, v_id, v_int, v_str
from ..functions.text import parse_iso, strip

# Topic of an answer: the first keyword found in "group question" (lower-cased).
TOPIC_KEYWORDS = [("island", "Island Cabinets"), ("lower", "Lower Cabinets"), ("upper", "Upper Cabinets"),
                  ("full height", "Full Height / Pantry"), ("pantry", "Full Height / Pantry"),
                  ("countertop", "Countertops")]
CABINET_TASK_ID = 31013
TRACKED_STATUSES = ["ASSIGNED", "IN_PROGRESS", "COMPLETED"]

ANSWER = ("struct<questionText:string,formControl:struct<id:string>,"
          "responseAnswerExport:struct<type:string,text:string,numberAnswer:struct<value:double>,"
          "optionAnswer:struct<name:string>,claimMediaIds:array<variant>>>")


def topic(group: Column, question: Column) -> Column:
    text = F.lower(F.concat_ws(" ", group, question))
    expr = None
    for kw, name in TOPIC_KEYWORDS:
        expr = F.when(text.contains(kw), name) if expr is None else expr.when(text.contains(kw), name)
    return expr.otherwise("General")


def yes_no(text: Column) -> Column:
    t = F.lower(strip(text))
    return (F.when((t == "yes") | t.startswith("yes,"), F.lit(True))
            .when((t == "no") | t.startswith("there is no"), F.lit(False)))


def answers(task_docs: DataFrame) -> DataFrame:
    """One row per question entry of each task document's response, in form order.

    A text that reads as yes or no gives ``bool_value`` instead of ``text_value``; ``raw_text`` keeps it.
    """
    t = F.col("_t")
    groups = F.try_variant_get(t["response"], "$.groups", "array<variant>")
    df = task_docs.select("*", v_int(t["assignmentId"]).alias("assignment_id")).filter(groups.isNotNull())
    df = df.select("*", F.posexplode(groups).alias("group_pos", "_g"))
    df = df.withColumn("group_name", strip(F.try_variant_get("_g", "$.name", "string")))
    qa = F.try_variant_get(F.col("_g"), "$.questionAndAnswers", "array<variant>")
    df = df.select("*", F.posexplode(F.coalesce(qa, F.array().cast("array<variant>"))).alias("question_pos", "_q"))
    q = F.try_variant_get(F.col("_q"), "$", ANSWER)
    e = q["responseAnswerExport"]
    kind = e["type"]
    raw_text = F.when(kind == "text", e["text"]).when(kind == "option", e["optionAnswer"]["name"])
    media = F.transform(F.coalesce(e["claimMediaIds"], F.array().cast("array<variant>")), lambda x: v_int(x))
    return df.select(
        "assignment_id", F.col("group_pos").cast("int"), F.col("question_pos").cast("int"), "group_name",
        strip(q["questionText"]).alias("question_text"), q["formControl"]["id"].alias("control_id"),
        kind.alias("answer_type"), F.when(yes_no(raw_text).isNull(), raw_text).alias("text_value"), raw_text.alias("raw_text"),
        F.when(kind == "number", e["numberAnswer"]["value"]).alias("number_value"),
        yes_no(raw_text).alias("bool_value"),
        F.when(kind == "image", media).alias("media_ids"),
        topic(F.col("group_name"), strip(q["questionText"])).alias("topic"),
        *[c for c in ("_t", "request_key") if c in task_docs.columns])


ANSWER_COLUMNS = ["assignment_id", "group_pos", "question_pos", "group_name", "question_text", "control_id",
                  "answer_type", "text_value", "number_value", "bool_value", "media_ids", "topic"]

# Answer columns of the cabinet submission, in table order (their question map comes from form_fields).
CABINET_COLUMNS = [
    "damage_description", "additional_notes", "countertops_lf", "lower_cabinets_damaged", "lower_cabinets_lf",
    "num_damaged_lower_boxes", "lower_cabinets_detached", "lower_face_frames_doors_drawers_available",
    "lower_face_frames_doors_drawers_damaged", "lower_finished_end_panels_damaged", "lower_end_panel_damage_present",
    "lower_counter_type", "upper_cabinets_damaged", "upper_cabinets_lf", "num_damaged_upper_boxes",
    "upper_cabinets_detached", "upper_face_frames_doors_drawers_available", "upper_face_frames_doors_drawers_damaged",
    "upper_finished_end_panels_damaged", "upper_end_panel_damage_present", "full_height_cabinets_damaged",
    "full_height_cabinets_lf", "num_damaged_full_height_boxes", "full_height_cabinets_detached",
    "full_height_face_frames_doors_drawers_available", "full_height_face_frames_doors_drawers_damaged",
    "full_height_finished_end_panels_damaged", "island_cabinets_damaged", "island_cabinets_lf",
    "num_damaged_island_boxes", "island_cabinets_detached", "island_face_frames_doors_drawers_available",
    "island_face_frames_doors_drawers_damaged", "island_finished_end_panels_damaged", "island_end_panel_damage_present",
    "island_counter_type",
]


def column_type(name: str) -> str:
    """Type of a submission column: lengths and counts are numbers, findings are yes or no."""
    if name.endswith("_lf") or name.startswith("num_"):
        return "int"
    return "boolean" if name.endswith(("_damaged", "_detached", "_present")) else "string"


def completed_cabinet_docs(task_docs: DataFrame, task_id: int = CABINET_TASK_ID) -> DataFrame:
    t = F.col("_t")
    return task_docs.filter((v_int(t["taskId"]) == task_id) & (v_str(t["status"]) == "COMPLETED"))


def pivot(answer_rows: DataFrame, fields: DataFrame, docs: DataFrame) -> DataFrame:
    """One wide row per completed form: mapped answers (latest in form order wins) plus task fields.

    Answers join the question map on trimmed (group, question).  The submission columns are fixed, so
    each is a conditional ``max_by`` over form position, and no pivot value scan is needed.
    """
    fmap = fields.select(strip(F.col("group_name")).alias("group_name"),
                         strip(F.col("question_text")).alias("question_text"), "column_name", "answer_kind").distinct()
    a = answer_rows.join(fmap, ["group_name", "question_text"])
    pos = F.struct("group_pos", "question_pos")
    value = (F.when(F.col("answer_kind") == "bool", F.col("bool_value").cast("string"))
             .when(F.col("answer_kind") == "int", F.when(F.col("number_value") >= 0, F.floor("number_value"))
                   .otherwise(F.ceil("number_value")).cast("string"))
             .otherwise(F.col("raw_text")))
    a = a.withColumn("_val", value)
    aggs = [F.max_by(F.col("_val"), F.when(F.col("column_name") == c, pos)).try_cast(column_type(c)).alias(c)
            for c in CABINET_COLUMNS]
    wide = a.groupBy("assignment_id").agg(*aggs)
    raw_df = answer_rows.groupBy("assignment_id", "group_name").agg(
        F.array_sort(F.collect_list(F.struct("group_pos", "question_pos", "question_text", F.col("raw_text").alias("text_value"),
                                             "number_value", "bool_value"))).alias("_qs"))
    raw_df = raw_df.groupBy("assignment_id").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("group_name", "_qs")))).alias("raw_data"))
    t = F.col("_t")
    link = F.try_variant_get(t["externalLinkData"], "$",
                             "struct<url:variant,firstName:variant,lastName:variant,email:variant,phone:variant>")
    base = docs.select(
        v_int(t["assignmentId"]).alias("assignment_id"), v_int(t["taskId"]).alias("task_id"),
        v_str(t["taskName"]).alias("task_name"), v_id(t["projectId"]).alias("project_id"),
        v_str(t["formId"]).alias("form_id"), v_str(t["formResponseId"]).alias("form_response_id"),
        v_str(t["status"]).alias("status"),
        parse_iso(v_date_text(t["dateAssigned"])).alias("date_assigned"),
        parse_iso(v_date_text(t["dateCompleted"])).alias("date_completed"),
        v_str(t["assignorEmail"]).alias("assignor_email"),
        v_str(link["url"]).alias("external_link_url"), v_str(link["firstName"]).alias("customer_first_name"),
        v_str(link["lastName"]).alias("customer_last_name"), v_str(link["email"]).alias("customer_email"),
        v_str(link["phone"]).alias("customer_phone"))
    return (base.join(wide, "assignment_id", "left").join(raw_df, "assignment_id", "left")
            .select(*base.columns, *CABINET_COLUMNS, "raw_data"))


def question_key(question: Column) -> Column:
    k = F.lower(strip(question))
    k = F.regexp_replace(k, "[ /]", "_")
    return F.regexp_replace(k, r"\?", "")


def attachments(answer_rows: DataFrame, media_urls: DataFrame) -> DataFrame:
    """One row per image id of each image answer, with its order and resolved link."""
    img = answer_rows.filter(F.col("answer_type") == "image")
    img = img.withColumn("project_id", v_int(F.col("_t")["projectId"]))
    rows = img.select("*", F.posexplode("media_ids").alias("_i", "media_id"))
    links = media_urls.select(F.col("project_id").alias("_p"), F.col("media_id").alias("_m"), "url")
    joined = rows.join(links, (F.col("project_id").cast("string") == F.col("_p"))
                       & (F.col("media_id").cast("string") == F.col("_m")), "left")
    return joined.select(
        "assignment_id", "project_id", "control_id", question_key(F.col("question_text")).alias("question_key"),
        "question_text", F.col("topic").alias("topic_category"), "media_id", "url",
        (F.col("_i") + 1).cast("int").alias("display_order"), F.lit(True).alias("is_active"),
        F.lit("image").alias("media_type"), "group_pos", "question_pos")


def _answer_text(bool_v: Column, num: Column, text: Column) -> Column:
    num_text = F.when(num == F.floor(num), F.floor(num).cast("string")).otherwise(num.cast("string"))
    return (F.when(bool_v.isNotNull(), F.when(bool_v, "true").otherwise("false"))
            .when(num.isNotNull(), num_text).otherwise(text))


def report(answer_rows: DataFrame, images: DataFrame) -> DataFrame:
    """Answers and images regrouped by topic, with the expiry of the form's first image link."""
    a = answer_rows.withColumn("_ans", _answer_text(F.col("bool_value"), F.col("number_value"), F.col("text_value")))
    per_topic = a.groupBy("assignment_id", "topic").agg(
        F.array_sort(F.collect_list(F.when(~F.col("answer_type").eqNullSafe("image"), F.struct(
            "group_pos", "question_pos", F.col("question_text").alias("question"), F.col("_ans").alias("answer")))))
        .alias("_a"))
    answers_col = F.transform("_a", lambda x: F.struct(x["question"].alias("question"), x["answer"].alias("answer")))
    imgs = images.groupBy("assignment_id", F.col("topic_category").alias("topic")).agg(
        F.array_sort(F.collect_list(F.struct("group_pos", "question_pos", "display_order", "media_id", "url")))
        .alias("_i"))
    first_url = images.filter(F.col("url").isNotNull()).groupBy("assignment_id").agg(
        F.min_by("url", F.struct("group_pos", "question_pos", "display_order")).alias("_u"))
    exp = urls.s3_expiry(F.col("_u"))["expires_at"]
    out = per_topic.join(imgs, ["assignment_id", "topic"], "left").join(first_url, "assignment_id", "left")
    return out.select("assignment_id", "topic", answers_col.alias("answers"),
                      F.coalesce(F.transform("_i", lambda x: F.struct(x["media_id"].alias("media_id"), x["url"].alias("url"))),
                                 F.array().cast("array<struct<media_id:bigint,url:string>>")).alias("images"),
                      exp.alias("link_expires_at"))


def tracked_tasks(task_events: DataFrame, submissions: DataFrame, task_id: int = CABINET_TASK_ID) -> DataFrame:
    """Latest status per cabinet task assignment, and whether it yields a submission and outbox row."""
    ev = (task_events.filter((F.col("task_id") == task_id) & F.col("task_status").isin(TRACKED_STATUSES))
          .select("event_id", "event_type", "timestamp", "task_id", "assignment_id", "project_id", "task_name",
                  "task_status").distinct())
    order = F.struct(parse_iso(F.col("timestamp")), F.col("event_id"))
    latest = ev.groupBy("assignment_id").agg(F.max_by(F.struct("project_id", "task_status", "event_id"), order).alias("_l"))
    have = submissions.select("assignment_id").distinct().withColumn("_form", F.lit(True))
    out = latest.join(have, "assignment_id", "left")
    has_form = (F.col("_l.task_status") == "COMPLETED") & F.coalesce(F.col("_form"), F.lit(False))
    return out.select("assignment_id", F.col("_l.project_id").alias("project_id"),
                      F.col("_l.task_status").alias("status"), F.col("_l.event_id").alias("event_id"),
                      has_form.alias("has_form"), has_form.alias("outbox"))


# Image types of a vendor order, by question key: the vendor's 13 image slots, then the questions of
# the current form, which ask for one photo per cabinet section.
IMAGE_TYPES = {
    "overview_photos": "overview",
    "lower_cabinet_box": "low_overview",
    "lower_face_frames_doors_drawers": "low_face",
    "lower_cabinet_end_panels": "low_end",
    "upper_cabinet_box": "upp_overview",
    "upper_face_frames_doors_drawers": "upp_face",
    "upper_cabinet_end_panels": "upp_end",
    "full_height_cabinet_box": "fh_overview",
    "full_height_face_frames_doors_drawers": "fh_face",
    "full_height_end_panels": "fh_end",
    "island_cabinet_box": "isl_overview",
    "island_face_frames_doors_drawers": "isl_face",
    "island_cabinet_end_panels": "isl_end",
    "overview_of_the_kitchen": "overview",
    "photo_of_lower_cabinet_damage": "low_overview",
    "photo_of_upper_cabinet_damage": "upp_overview",
    "photo_of_the_pantry": "fh_overview",
    "photo_of_the_island": "isl_overview",
}

# Fields that the vendor's order format gives to cabinet damage, and the submission column of each.
REPAIR_FIELDS = {
    "damage_description": "damage_description",
    "upper_cabinets_damaged": "upper_cabinets_damaged",
    "upper_cabinets_damaged_count": "num_damaged_upper_boxes",
    "upper_cabinets_detached": "upper_cabinets_detached",
    "upper_faces_frames_doors_drawers_available": "upper_face_frames_doors_drawers_available",
    "upper_faces_frames_doors_drawers_damaged": "upper_face_frames_doors_drawers_damaged",
    "upper_end_panels_damaged": "upper_finished_end_panels_damaged",
    "lower_cabinets_damaged": "lower_cabinets_damaged",
    "lower_cabinets_damaged_count": "num_damaged_lower_boxes",
    "lower_cabinets_detached": "lower_cabinets_detached",
    "lower_faces_frames_doors_drawers_available": "lower_face_frames_doors_drawers_available",
    "lower_faces_frames_doors_drawers_damaged": "lower_face_frames_doors_drawers_damaged",
    "lower_end_panels_damaged": "lower_finished_end_panels_damaged",
    "lower_cabinets_counter_top_type": "lower_counter_type",
    "full_height_cabinets_damaged": "full_height_cabinets_damaged",
    "full_height_pantry_cabinets_damaged_count": "num_damaged_full_height_boxes",
    "full_height_pantry_cabinets_detached": "full_height_cabinets_detached",
    "full_height_frames_doors_drawers_available": "full_height_face_frames_doors_drawers_available",
    "full_height_frames_doors_drawers_damaged": "full_height_face_frames_doors_drawers_damaged",
    "full_height_end_panels_damaged": "full_height_finished_end_panels_damaged",
    "island_cabinets_damaged": "island_cabinets_damaged",
    "island_cabinets_damaged_count": "num_damaged_island_boxes",
    "island_cabinets_detached": "island_cabinets_detached",
    "island_frames_doors_drawers_available": "island_face_frames_doors_drawers_available",
    "island_frames_doors_drawers_damaged": "island_face_frames_doors_drawers_damaged",
    "island_end_panels_damaged": "island_finished_end_panels_damaged",
    "island_cabinets_counter_top_type": "island_counter_type",
    "other_details_and_instructions": "additional_notes",
}
LENGTH_FIELDS = {
    "upper_cabinets_linear_ft": "upper_cabinets_lf",
    "lower_cabinets_linear_ft": "lower_cabinets_lf",
    "full_height_cabinets_linear_ft": "full_height_cabinets_lf",
    "island_cabinets_linear_ft": "island_cabinets_lf",
    "counter_top_linear_ft": "countertops_lf",
}


def _repair_value(column: str) -> Column:
    """An unanswered question counts as no, none or empty text; availability is told in words."""
    c = F.col(column)
    if column.endswith("_available"):
        return F.when(c.isNull(), "No").when(F.lower(strip(c)).isin("yes", "true", "1"), "yes").otherwise("no")
    return F.coalesce(c, {"boolean": F.lit(False), "int": F.lit(0), "string": F.lit("")}[column_type(column)])


def vendor_orders(submissions: DataFrame, images: DataFrame, carrier_id: str = "", subscription_id: str = "") -> DataFrame:
    """The order a repair vendor expects for each submission, as JSON in the vendor's format.

    It holds the insured, the adjuster, the linked images of known type in form order, the damage of all four
    cabinet sections, and lengths in feet (null when not measured).  Images of other questions and images
    without a link are left out.
    """
    types = F.create_map(*[F.lit(x) for pair in IMAGE_TYPES.items() for x in pair])
    usable = images.withColumn("image_type", F.try_element_at(types, F.col("question_key"))).filter(
        F.col("image_type").isNotNull() & (F.col("url") != ""))
    place = F.struct("group_pos", "question_pos", "display_order", "image_type", "url")
    per_form = usable.groupBy("assignment_id").agg(F.array_sort(F.collect_list(place)).alias("_images"))
    rows = submissions.join(per_form, "assignment_id", "left")
    chosen = F.transform("_images", lambda x: F.struct(x["image_type"].alias("image_type"), x["url"].alias("url")))

    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    def blank(*names: str) -> list[Column]:
        return [F.lit("").alias(n) for n in names]

    nothing = F.lit(None).cast("string")
    name = F.concat_ws(" ", *[F.when(F.col(c) != "", F.col(c)) for c in ("customer_first_name", "customer_last_name")])
    order = F.struct(
        F.lit(carrier_id).alias("carrier_id"), F.lit(subscription_id).alias("subscription_id"),
        text("assignment_id").alias("integration_test_id"),
        text("project_id").alias("claim_number"), text("project_id").alias("external_claim_id"),
        *blank("cat_code"), F.lit("Other").alias("claim_type"),
        text("damage_description").alias("claim_type_other_description"), nothing.alias("loss_type"),
        F.col("date_assigned").alias("loss_date"), F.lit("one_hour").alias("service_level"),
        F.struct(name.alias("name"), *blank("street_number", "street_name", "city", "state", "zip_code"),
                 nothing.alias("country")).alias("insured"),
        F.struct(F.lit(carrier_id).alias("carrier_id"), *blank("adjuster_id", "first_name", "last_name", "phone"),
                 text("assignor_email").alias("email")).alias("adjuster"),
        F.coalesce(chosen, F.array().cast("array<struct<image_type:string,url:string>>")).alias("images"),
        F.struct(*[_repair_value(c).alias(f) for f, c in REPAIR_FIELDS.items()]).alias("cabinet_repair_specs"),
        F.struct(*[F.col(c).alias(f) for f, c in LENGTH_FIELDS.items()]).alias("opinion_replacement_value_specs"))
    return rows.select("assignment_id", "project_id", F.to_json(order, {"ignoreNullFields": "false"}).alias("payload"))


# Media descriptions always included in a mitigation submission.
MITIGATION_DESCRIPTIONS = ["Moisture map", "Drying log", "Equipment setup"]
MITIGATION_TASK_IDS = [31021, 31022]


def mitigation(tasks: DataFrame, image_answers: DataFrame, projects: DataFrame, media: DataFrame) -> DataFrame:
    """Media per completed mitigation task: those its form names (an equi-join on media id) and
    those whose description is on the fixed list (joined per project, only for listed media),
    so no task is paired with every media row of its project."""
    t = tasks.filter(F.col("task_id").isin(MITIGATION_TASK_IDS) & (F.col("status") == "COMPLETED")) \
        .select("assignment_id", "project_id")
    m = media.select("project_id", "media_id", "media_description", "full_download_link", "_pos")
    named = (image_answers.filter(F.col("answer_type") == "image")
             .select("assignment_id", F.explode("media_ids").alias("_mid"))
             .select("assignment_id", F.col("_mid").cast("string").alias("media_id")).distinct()
             .join(t, "assignment_id"))
    by_name = named.join(m, ["project_id", "media_id"]).withColumn("named_in_form", F.lit(True))
    listed = m.filter(F.col("media_description").isin(MITIGATION_DESCRIPTIONS))
    by_list = t.join(listed, "project_id").withColumn("named_in_form", F.lit(False))
    cand = by_name.unionByName(by_list)
    first = cand.groupBy("assignment_id", "media_id").agg(
        F.min_by(F.struct("project_id", "media_description", "full_download_link"), "_pos").alias("_m"),
        F.max(F.col("named_in_form")).alias("named_in_form"))
    p = projects.groupBy("project_id").agg(F.min_by(F.struct("master_file_name", "status"), "request_key").alias("_p"))
    out = first.select("assignment_id", "media_id", "_m.*", "named_in_form").join(p, "project_id", "left")
    return out.select("assignment_id", "media_id", "project_id", F.col("_p.master_file_name").alias("master_file_name"),
                      F.col("_p.status").alias("project_status"), "media_description", "full_download_link",
                      "named_in_form")
