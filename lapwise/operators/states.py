"""Rule-based strategy calls over race states.

A race state is one decision point: our driver's context, tyre and fuel state,
nearby competitors (an array of structs) and race control flags.  Every rule is
a native expression on one row; competitor rules use higher-order array
functions, so no row leaves the JVM and no competitor list is exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.rules import pit_threshold
from lapwise.functions.text import model_probability


def distinct_states(states: DataFrame) -> DataFrame:
    """Race states with retried copies removed (one row per state_id)."""
    return states.dropDuplicates(["state_id"])


def _tyre_cols(age: Column, compound: Column, fuel_laps: Column, temps: Column):
    raw_score = F.when(age.isNotNull(), F.greatest(F.lit(1.0), F.lit(10.0) - age / 3.0))
    cliff = (
        F.when(((compound == "SOFT") & (age > 15)) | ((compound == "MEDIUM") & (age > 20)), "High")
        .when((compound == "HARD") & (age > 30), "Medium")
        .otherwise("Low")
    )
    hottest = F.array_max(F.array_compact(temps))
    temp_issue = F.when(F.coalesce(hottest > 110, F.lit(False)), "Overheating").otherwise("None")
    rec = (
        F.when((cliff == "High") | F.coalesce(raw_score < 4, F.lit(False)), "Pit now")
        .when((cliff == "Medium") | F.coalesce(raw_score < 6, F.lit(False)), "Monitor closely")
        .otherwise("Can extend")
    )
    return F.round(raw_score, 1), cliff, fuel_laps < 5, temp_issue, rec


def tyre_columns() -> list[Column]:
    """Tyre score, cliff risk, fuel and temperature flags and a pit/monitor/extend call."""
    t = F.col("tire_state")
    temps = F.array(
        t["temperature"]["front_left"], t["temperature"]["front_right"],
        t["temperature"]["rear_left"], t["temperature"]["rear_right"],
    )
    score, cliff, fuel, temp, rec = _tyre_cols(
        t["age"], t["compound"], F.col("fuel_state")["laps_remaining_on_fuel"], temps
    )
    return [score.alias("score"), cliff.alias("cliff_risk"), fuel.alias("fuel_critical"), temp.alias("temp_issue"),
            rec.alias("recommendation")]


def tyre_assessment(states: DataFrame) -> DataFrame:
    """``tyre_columns`` of every race state."""
    return states.select("state_id", *tyre_columns())


def control_columns() -> list[Column]:
    """Severity, pit-window opening and a call from flags and safety cars; first match wins."""
    rc = F.col("race_control")
    red = F.coalesce(rc["red_flag"], F.lit(False))
    sc = F.coalesce(rc["safety_car"], F.lit(False))
    vsc = F.coalesce(rc["virtual_safety_car"], F.lit(False))
    yellow = F.coalesce(F.size(rc["yellow_flags"]) > 0, F.lit(False))
    severity = (
        F.when(red, "Critical").when(sc | vsc, "Significant").when(yellow, "Minor").otherwise("Normal")
    )
    open_window = red | sc | vsc
    rec = F.when(open_window, "Pit now").when(yellow, "Wait for SC").otherwise("Pit on schedule")
    return [severity.alias("severity"), open_window.alias("pit_window_open"), rec.alias("recommendation")]


def race_control_calls(states: DataFrame) -> DataFrame:
    """``control_columns`` of every race state."""
    return states.select("state_id", *control_columns())


def threat_columns() -> list[Column]:
    """Main rival threat, undercut target and undercut risk from nearby competitors.

    Relevant rivals are within 20 s and on another position; list order breaks
    ties.  A list whose relevant rivals all sit at gap 0 has no main threat.
    """
    ctx, tyre = F.col("race_context"), F.col("tire_state")
    our_pos, our_age, lap = ctx["position"], tyre["age"], ctx["current_lap"]
    indexed = F.transform(F.col("competitors"), lambda c, i: F.struct(c.alias("c"), i.alias("i")))
    relevant = F.filter(
        indexed,
        lambda x: (F.abs(x["c"]["gap_to_us"]) < 20) & ~x["c"]["position"].eqNullSafe(our_pos),
    )
    ahead = F.filter(relevant, lambda x: x["c"]["gap_to_us"] > 0)
    behind = F.filter(relevant, lambda x: x["c"]["gap_to_us"] < 0)
    closest_ahead = F.array_min(F.transform(ahead, lambda x: F.struct(x["c"]["gap_to_us"], x["i"], x["c"]["driver"].alias("d"))))
    closest_behind = F.array_min(F.transform(behind, lambda x: F.struct(-x["c"]["gap_to_us"], x["i"], x["c"]["driver"].alias("d"))))
    main = (
        F.when(F.size(ahead) > 0, closest_ahead["d"])
        .when(F.size(behind) > 0, closest_behind["d"])
        .when(F.size(relevant) == 0, F.lit("None"))
    )
    target = F.get(F.filter(ahead, lambda x: x["c"]["tire_age"] > our_age + 5), 0)["c"]
    risk = F.get(F.filter(behind, lambda x: x["c"]["tire_age"] < our_age - 5), 0)["c"]
    has_t, has_r = target.isNotNull(), risk.isNotNull()
    return [
        main.alias("main_threat"),
        target["driver"].alias("undercut_driver"),
        F.when(has_t, F.when(target["gap_to_us"] < 15, "High").otherwise("Medium")).otherwise("Low").alias(
            "undercut_feasibility"),
        F.when(has_t, lap).alias("window_start"),
        F.when(has_t, lap + 3).alias("window_end"),
        risk["driver"].alias("risk_driver"),
        F.when(has_r, F.when(F.abs(risk["gap_to_us"]) < 10, "High").otherwise("Medium")).otherwise("Low").alias(
            "risk_level"),
        F.when(has_r, lap + 2).alias("expected_pit_lap"),
        F.when(has_t, "Pit early").otherwise("Pit on schedule").alias("recommendation"),
    ]


def competitor_threats(states: DataFrame) -> DataFrame:
    """``threat_columns`` of every race state."""
    return states.select("state_id", *threat_columns())


def rule_calls(states: DataFrame) -> DataFrame:
    """Every rule's answer per state in one pass, as the structs tyre, threat, control and vote."""
    calls = states.select("state_id", "model_recommendation", "tire_state", F.struct(*tyre_columns()).alias("tyre"),
                          F.struct(*threat_columns()).alias("threat"), F.struct(*control_columns()).alias("control"))
    return calls.withColumn("vote", F.struct(*vote_columns()))


def pit_votes(states: DataFrame) -> DataFrame:
    """Weighted vote of model, tyre, competitor and race-control calls."""
    return rule_calls(states).select("state_id", "vote.*")


def vote_columns() -> list[Column]:
    """Votes over the model's text and the structs tyre, threat and control."""
    says_pit = F.coalesce(F.lower(F.col("model_recommendation")).contains("pit"), F.lit(False))
    pit = (
        F.when(says_pit, 2).otherwise(0)
        + F.when(F.col("tyre.recommendation") == "Pit now", 1).otherwise(0)
        + F.when(F.col("threat.recommendation") == "Pit early", 1).otherwise(0)
        + F.when(F.col("threat.undercut_feasibility") == "High", 1).otherwise(0)
        + F.when(F.col("control.pit_window_open"), 3).otherwise(0)
    )
    stay = F.when(~says_pit, 2).otherwise(0) + F.when(F.col("tyre.recommendation") == "Can extend", 1).otherwise(0)
    go, compound = pit > stay, F.col("tire_state.compound")
    target = F.when(go, F.when(compound == "MEDIUM", "HARD").otherwise("MEDIUM")).otherwise(compound)
    return [
        pit.cast("int").alias("pit_votes"),
        stay.cast("int").alias("stay_votes"),
        F.when(go, "PIT_NOW").otherwise("STAY_OUT").alias("decision"),
        target.alias("target_tire"),
        F.when(~go, F.lit(5)).cast("int").alias("laps_to_wait"),
        (F.greatest(pit, stay) / (pit + stay)).alias("confidence"),
    ]


def pit_threshold_calls(states: DataFrame, default_degradation: float = 0.05) -> DataFrame:
    """Pit or stay call from each logged model probability and the tyre's threshold."""
    t = F.col("tire_state")
    p = model_probability(F.col("model_recommendation"))
    deg = F.coalesce(t["degradation_rate"], F.lit(default_degradation))
    thr = pit_threshold(t["compound"], t["age"], deg)
    out = states.select("state_id", p.alias("pit_probability"), thr.alias("threshold"))
    out = out.where(F.col("pit_probability").isNotNull())
    return out.select(
        "state_id", "pit_probability", "threshold",
        (F.col("pit_probability") >= F.col("threshold")).alias("should_pit"),
        F.greatest(F.col("pit_probability"), 1 - F.col("pit_probability")).alias("confidence"),
    )


# Replies ------------------------------------------------------------------------------------------

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _decision_object(body: Column) -> tuple[Column, Column]:
    """(whether the body is one JSON object apart from white space around it, that object as a variant)."""
    text = F.regexp_replace(body, r"^\s+|\s+$", "")
    # inside brackets, anything after the object makes a second element or no JSON at all
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    v = F.when(F.try_variant_get(alone, "$[1]", "variant").isNull(), F.try_variant_get(alone, "$[0]", "variant"))
    is_obj = text.startswith("{") & text.endswith("}") & v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    return F.coalesce(is_obj, F.lit(False)), v


def _typed_field(is_obj: Column, v: Column, name: str, want: str) -> Column:
    """The field as ``want``, null when it is absent or of another JSON type."""
    f = F.try_variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(f)
    ok = {
        "string": kind == "STRING",
        "int": kind.isin(*INTEGER_TYPES),
        "double": kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
        "array<string>": kind.isin("ARRAY<STRING>", "ARRAY<VOID>"),
    }[want]
    return F.when(is_obj & ok, F.try_variant_get(f, "$", want))


def parsed_decision_fields(body: Column) -> tuple[Column, ...]:
    """(is_json_object, decision, laps_to_wait, target_tire, confidence) of a reply body."""
    ok, v = _decision_object(body)
    return (ok, _typed_field(ok, v, "decision", "string"), _typed_field(ok, v, "laps_to_wait", "int"),
            _typed_field(ok, v, "target_tire", "string"), _typed_field(ok, v, "confidence", "double"))


def parsed_explanation_fields(body: Column) -> tuple[Column, ...]:
    """(is_json_object, reasoning, key_factors, risks, alternative_strategy) of a reply body."""
    ok, v = _decision_object(body)
    return (ok, _typed_field(ok, v, "reasoning", "string"), _typed_field(ok, v, "key_factors", "array<string>"),
            _typed_field(ok, v, "risks", "string"), _typed_field(ok, v, "alternative_strategy", "string"))


def parse_decisions(replies: DataFrame, votes: DataFrame) -> DataFrame:
    """Decision replies parsed as JSON, falling back to the rule-based vote."""
    ok, decision, wait, tire, conf = parsed_decision_fields(F.col("body"))
    d = replies.where(F.col("kind") == "decision").select(
        "reply_id", "state_id", "created_at", ok.alias("_ok"), decision.alias("_d"), wait.alias("_w"),
        tire.alias("_t"), conf.alias("_c"),
    )
    v = votes.select("state_id", "decision", "laps_to_wait", "target_tire", "confidence")
    j = d.join(v, "state_id", "left")
    ok_c = F.col("_ok")
    return j.select(
        "reply_id", "state_id",
        F.when(ok_c, "llm").otherwise("rule_based").alias("method"),
        F.when(ok_c, F.col("_d")).otherwise(F.col("decision")).alias("decision"),
        F.when(ok_c, F.col("_w")).otherwise(F.col("laps_to_wait")).alias("laps_to_wait"),
        F.when(ok_c, F.col("_t")).otherwise(F.col("target_tire")).alias("target_tire"),
        F.when(ok_c, F.col("_c")).otherwise(F.col("confidence")).alias("confidence"),
        "created_at",
    )


def _latest_reply(replies: DataFrame, ok: Column, fields: Column) -> DataFrame:
    """(state_id, llm): ``fields`` of each state's latest decision reply that is ``ok``."""
    decisions = replies.where(F.col("kind") == "decision").select("state_id", "reply_id", "created_at", ok.alias("_ok"), fields.alias("_v"))
    return decisions.where("_ok").groupBy("state_id").agg(F.max_by("_v", F.struct("created_at", "reply_id")).alias("llm"))


def race_decisions(states: DataFrame, replies: DataFrame) -> DataFrame:
    """Final decision per state: the latest valid JSON reply, else the rule-based vote.

    ``messages`` logs one line per step: model, tyre, competitor, race control, decision.
    """
    ok, decision, wait, tire, conf = parsed_decision_fields(F.col("body"))
    llm = _latest_reply(replies, ok, F.struct(decision.alias("decision"), tire.alias("target_tire"), wait.alias("laps_to_wait"),
                                              conf.alias("confidence")))
    j = rule_calls(states).join(llm, "state_id", "left")
    use_llm = F.col("llm").isNotNull()

    def pick(name: str) -> Column:
        return F.when(use_llm, F.col("llm")[name]).otherwise(F.col("vote")[name])

    method = F.when(use_llm, "llm").otherwise("rule_based")
    messages = F.array(
        F.concat(F.lit("model: "), F.coalesce(F.col("model_recommendation"), F.lit("no model output"))),
        F.format_string("tyre: score %.1f, cliff risk %s, %s", "tyre.score", "tyre.cliff_risk", "tyre.recommendation"),
        F.format_string("competitor: main threat %s, undercut %s, %s", F.coalesce("threat.main_threat", F.lit("none")),
                        "threat.undercut_feasibility", "threat.recommendation"),
        F.format_string("race control: %s, %s", "control.severity", "control.recommendation"),
        F.format_string("decision: %s (%s)", pick("decision"), method),
    )
    return j.select(
        "state_id", method.alias("method"), pick("decision").alias("decision"),
        pick("target_tire").alias("target_tire"), pick("laps_to_wait").cast("int").alias("laps_to_wait"),
        pick("confidence").cast("double").alias("confidence"), F.col("tyre.recommendation").alias("tyre_recommendation"),
        "threat.main_threat", "control.severity", messages.alias("messages"),
    )


def decision_explanations(states: DataFrame, replies: DataFrame, default_degradation: float = 0.05) -> DataFrame:
    """Why each final decision was made: the texts of the reply behind it, else those of the rule-based vote.

    ``model_reason`` tells the tyre facts that the pit model looked at.  Missing facts read as None.
    """
    ok, reasoning, factors, risks, other = parsed_explanation_fields(F.col("body"))
    llm = _latest_reply(replies, ok, F.struct(reasoning.alias("reasoning"), factors.alias("key_factors"), risks.alias("risks"),
                                              other.alias("alternative_strategy")))
    j = rule_calls(states).join(llm, "state_id", "left")
    use_llm, pits = F.col("llm").isNotNull(), F.col("vote.decision") == "PIT_NOW"

    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("None"))

    score = F.when(F.col("tyre.score").isNull(), "None").otherwise(F.format_string("%.1f", "tyre.score"))
    by_rule = {
        "reasoning": F.format_string(
            "Decision based on %s votes for pit, %s for stay out. Key factors: Telemetry=%s, Competitor=%s, RaceControl=%s",
            text("vote.pit_votes"), text("vote.stay_votes"), text("tyre.cliff_risk"), text("threat.main_threat"), text("control.severity")),
        "key_factors": F.array(F.concat(F.lit("Tire condition: "), score, F.lit("/10")), F.concat(F.lit("Cliff risk: "), text("tyre.cliff_risk")),
                               F.concat(F.lit("Competitor threat: "), text("threat.main_threat"))),
        "risks": F.when(pits, "May lose track position").otherwise("Tire degradation may worsen"),
        "alternative_strategy": F.when(pits, "Stay out if SC deploys").otherwise("Pit if VSC/SC"),
    }
    rate = F.coalesce("tire_state.degradation_rate", F.lit(default_degradation))
    return j.select(
        "state_id", F.when(use_llm, "llm").otherwise("rule_based").alias("method"),
        *[F.when(use_llm, F.col("llm")[name]).otherwise(rule).alias(name) for name, rule in by_rule.items()],
        F.format_string("Tire: %s, Age: %s, Deg: %.4f", text("tire_state.compound"), text("tire_state.age"), rate).alias("model_reason"),
    )


def advice_outcomes(advice: DataFrame, requests: DataFrame, typed: DataFrame, soon: int = 5) -> DataFrame:
    """Each advice reply beside the driver's next real stop at or after the lap asked about.

    ``lap_error`` is positive when the advice came too late.  ``pitted_soon`` is null for a driver without laps.
    """
    # one row per driver and session, with the few laps on which they stopped
    stops = typed.groupBy("session_key", "driver").agg(F.collect_set(F.when(F.col("pit_in_ms").isNotNull(), F.col("lap_number"))).alias("stops"))
    asked = requests.select("request_id", "session_key", "driver", "current_lap")
    j = advice.join(asked, "request_id").join(stops, ["session_key", "driver"], "left")
    j = j.withColumn("next_pit_lap", F.array_min(F.filter("stops", lambda lap: lap >= F.col("current_lap"))))
    return j.select(
        "reply_id", "request_id", "session_key", "driver", "current_lap", "pit_probability", "recommended_lap", "next_pit_lap",
        (F.col("recommended_lap") - F.col("next_pit_lap")).alias("lap_error"),
        F.when(F.col("stops").isNotNull(), F.coalesce(F.col("next_pit_lap") <= F.col("current_lap") + soon, F.lit(False))).alias("pitted_soon"),
    )
