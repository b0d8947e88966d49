"""Intake scoring: validation, history lookup, feature recompute, maintenance
days, call window and advisor message.

Scoring is set-at-a-time: a batch (or micro-batch) of intakes is validated
with one chain of conditions, matched against the serving history, and the
affected vehicles' features are recomputed with the same window transform
as training, so train/serve parity holds by construction.  Only the history
of vehicles named by the intakes is read: a semi-join on the intake keys runs
before any aggregation of the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.operators.catalog import catalog_from_features
from returnwise.operators.history import visit_features
from returnwise.operators.maintenance import attach_plan

VALIDATED_COLUMNS = ("intake_id", "subject_key", "entry_on", "close_on", "meter", "payer_type", "work_type",
                     "error_code", "error_reason")


def subject_key(raw: Column) -> Column:
    """VIN as typed, without surrounding white space, upper-cased."""
    return F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))


def distinct_intakes(intakes: DataFrame) -> DataFrame:
    """Intakes delivered more than once (same intake_id) count once."""
    return intakes.dropDuplicates(["intake_id"])


def normalise_intakes(intakes: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    as_of = F.lit(cfg.today())
    entry = F.coalesce(F.col("opened_on"), as_of)
    return intakes.select(
        "intake_id",
        subject_key(F.col("subject_id")).alias("subject_key"),
        entry.alias("entry_on"),
        F.coalesce(F.col("closed_on"), entry).alias("close_on"),
        "meter",
        F.col("payer_type").alias("_given_payer"),
        F.col("work_type").alias("_given_work"),
        F.coalesce(F.col("payer_type"), F.lit(cfg.default_payer_type)).alias("payer_type"),
        F.coalesce(F.col("work_type"), F.lit(cfg.default_work_type)).alias("work_type"),
    )


def last_visits(history: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per vehicle: latest visit (greatest entry date, then work order), visit count and last known year.

    ``keys`` (a ``subject_id`` column) restricts the history to those vehicles
    before aggregating; ``max_by`` aggregates combine partially before the
    shuffle, so a vehicle with very many visits costs one small state per task.
    """
    if keys is not None:
        history = history.join(keys, "subject_id", "left_semi")
    order = F.struct("opened_on", "visit_id")
    last = F.max_by(F.struct("visit_id", "opened_on", "closed_on", "meter", "model_line"), order)
    year_order = F.when(F.col("model_year").isNotNull(), order)
    return history.groupBy("subject_id").agg(
        last.alias("last"),
        F.count(F.lit(1)).alias("visit_total"),
        F.max_by("model_year", year_order).alias("model_year"),
    ).select("subject_id", F.col("last.visit_id").alias("last_visit_id"),
             F.col("last.opened_on").alias("last_opened_on"), F.col("last.closed_on").alias("last_closed_on"),
             F.col("last.meter").alias("last_meter"), F.col("last.model_line").alias("last_model_line"),
             "visit_total", "model_year")


def _with_last_visit(normalised: DataFrame, history: DataFrame, restrict: bool = True) -> DataFrame:
    """Attach each intake's last visit.  ``restrict`` first narrows the history
    to the intakes' vehicles (batch); a stream joins the full per-vehicle table."""
    if restrict:
        keys = (normalised.select(F.col("subject_key").alias("subject_id"))
                .where(F.col("subject_id").isNotNull()).distinct())
        last = last_visits(history, keys)
    else:
        last = last_visits(history)
    return normalised.join(last, normalised["subject_key"] == last["subject_id"], "left").drop("subject_id")


def validation_columns(cfg: Settings = DEFAULT) -> tuple[Column, Column]:
    """(error_code, error_reason) of the first failing check, NULL when all pass."""
    meter = F.col("meter")
    bad_body = (meter.isNull() | (meter < 0) | (meter >= F.lit(cfg.max_meter))
                | (F.col("_given_payer").isNotNull() & ~F.col("_given_payer").isin(*cfg.valid_payer_types))
                | (F.col("_given_work").isNotNull() & ~F.col("_given_work").isin(*cfg.valid_work_types)))
    unknown = F.col("subject_key").isNull() | F.col("last_opened_on").isNull()
    future = F.col("entry_on") > F.lit(cfg.today())
    close_before = F.col("close_on") < F.col("entry_on")
    not_after = F.col("entry_on") <= F.col("last_opened_on")
    below = (F.col("last_meter").isNotNull() & (F.col("last_meter") < F.lit(cfg.max_meter))
             & (F.col("last_meter") > meter))
    checks = [(bad_body, 422, "invalid_body"), (unknown, 404, "unknown_subject"), (future, 422, "future_entry"),
              (close_before, 422, "close_before_entry"), (not_after, 409, "entry_not_after_last"),
              (below, 422, "meter_below_last")]
    code = F.lit(None).cast("int")
    reason = F.lit(None).cast("string")
    for condition, c, r in reversed(checks):
        code = F.when(condition, F.lit(c)).otherwise(code)
        reason = F.when(condition, F.lit(r)).otherwise(reason)
    return code, reason


def validate_intakes(intakes: DataFrame, history: DataFrame, cfg: Settings = DEFAULT,
                     keep_context: bool = False, streaming: bool = False) -> DataFrame:
    """One row per intake_id with its normalised fields and first failing error, if any.

    With ``streaming`` the caller has already de-duplicated the stream (with
    bounded state) and the history side is a static per-vehicle table.
    """
    unique = intakes if streaming else distinct_intakes(intakes)
    joined = _with_last_visit(normalise_intakes(unique, cfg), history, restrict=not streaming)
    code, reason = validation_columns(cfg)
    out = joined.select("*", code.alias("error_code"), reason.alias("error_reason"))
    if keep_context:
        return out.drop("_given_payer", "_given_work")
    return out.select(*VALIDATED_COLUMNS)


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("error_code").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("error_code").isNotNull())


def last_visit_lookup(intakes: DataFrame, history: DataFrame) -> DataFrame:
    """Each intake's vehicle in the serving history and its latest visit (NULLs when unknown)."""
    keyed = distinct_intakes(intakes).select("intake_id", subject_key(F.col("subject_id")).alias("subject_key"))
    joined = _with_last_visit(keyed, history)
    return joined.select("intake_id", "subject_key", F.col("last_visit_id").isNotNull().alias("found"),
                         "last_visit_id", "last_opened_on", "last_closed_on", "last_meter", "visit_total",
                         "model_year")


def recompute_with_intake(validated: DataFrame, history: DataFrame, plans: DataFrame,
                          cfg: Settings = DEFAULT) -> DataFrame:
    """Catalog row of each accepted intake's vehicle as if the intake were its newest visit.

    Computed from per-vehicle summaries (see :mod:`returnwise.operators.append_visit`):
    the cost does not grow with the number of intakes per vehicle, and a
    vehicle with a huge history is spread over many tasks.
    """
    from returnwise.operators.append_visit import append_intake_features
    ok = accepted(validated).select("intake_id", "subject_key", "entry_on", "close_on", "meter", "payer_type",
                                    "work_type")
    return append_intake_features(ok, history, plans, cfg)


def replay_with_intake(validated: DataFrame, history: DataFrame, plans: DataFrame,
                       cfg: Settings = DEFAULT) -> DataFrame:
    """Same result as :func:`recompute_with_intake` by replaying the full history per intake.

    Every intake gets its own what-if history (the vehicle's visits plus the
    intake), separated by ``intake_id`` in the window partition.  Simple and
    obviously right, but its cost grows with intakes x history per vehicle;
    kept as the cross-check of the summary-based path.
    """
    ok = accepted(validated).select("intake_id", "subject_key", "entry_on", "close_on", "meter", "payer_type",
                                    "work_type")
    last = last_visits(history, ok.select(F.col("subject_key").alias("subject_id")).distinct())
    new_visits = ok.join(last, ok["subject_key"] == last["subject_id"], "inner").select(
        "intake_id", F.col("subject_key").alias("subject_id"), F.lit(cfg.intake_visit_id).alias("visit_id"),
        F.col("entry_on").alias("opened_on"), F.col("close_on").alias("closed_on"), "meter",
        F.col("last_model_line").alias("model_line"), "model_year", "payer_type", "work_type",
        F.lit(False).alias("is_onboarding"))
    past = history.join(ok.select("intake_id", F.col("subject_key").alias("subject_id")), "subject_id").select(
        "intake_id", "subject_id", "visit_id", "opened_on", "closed_on", "meter", "model_line", "model_year",
        "payer_type", "work_type", "is_onboarding")
    features = visit_features(past.unionByName(new_visits), plans, cfg, scope=("intake_id",))
    newest = features.where(F.col("visit_id") == F.lit(cfg.intake_visit_id))
    rows = catalog_from_features(newest, cfg, carry=("intake_id",))
    return rows.withColumnRenamed("subject_id", "subject_key")


def with_maintenance(catalog: DataFrame, plans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Catalog rows plus ``maintenance_days``, ``maintenance_basis`` and ``maintenance_reason``.

    Plan days, or plan distance at the vehicle's usual pace when that comes
    sooner.  Added as columns (no join back), so a caller that needs both the
    catalog and its maintenance days computes the catalog once.
    """
    with_plan = attach_plan(catalog, plans, cfg)
    rate = F.col("rate_median")
    distance_days = F.col("p_plan_units") / rate
    by_distance = rate.isNotNull() & (rate > 0) & (distance_days < F.col("p_plan_days"))
    units_text = F.translate(F.format_number(F.col("p_plan_units"), 0), ",", ".")
    distance_reason = F.format_string("a %s km/día cumple %s km en %s días (plan %s)",
                                      F.format_string("%.1f", F.bround(rate, 1)), units_text,
                                      F.format_string("%.0f", F.bround(distance_days, 0)), F.col("p_plan_name"))
    calendar_reason = F.format_string("cumple %d días (plan %s)", F.col("p_plan_days"), F.col("p_plan_name"))
    out = with_plan.select(
        "*",
        F.when(by_distance, distance_days).otherwise(F.col("p_plan_days").cast("double")).alias("maintenance_days"),
        F.when(by_distance, F.lit("distance")).otherwise(F.lit("calendar")).alias("maintenance_basis"),
        F.when(by_distance, distance_reason).otherwise(calendar_reason).alias("maintenance_reason"),
    )
    return out.drop("p_plan_id", "p_plan_days", "p_plan_units", "p_plan_name")


def days_to_maintenance(catalog: DataFrame, plans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Days until each vehicle's next service: plan days, or plan distance at its usual pace if sooner."""
    return with_maintenance(catalog, plans, cfg).select(
        "subject_id", F.col("maintenance_days").alias("days"), F.col("maintenance_basis").alias("basis"),
        F.col("maintenance_reason").alias("reason"))


def margin_days(cfg: Settings = DEFAULT) -> float | None:
    """Call-window margin: holdout error, or the cross-validated error when that is zero."""
    if cfg.call_margin_days:
        return cfg.call_margin_days
    if cfg.call_margin_days is not None and cfg.call_margin_days == 0:
        return cfg.cv_margin_days
    return None


def call_state(call_from: Column, call_to: Column, as_of: dt.date) -> Column:
    """Whether to schedule a call, call now, or call at once because the window has passed."""
    today = F.lit(as_of)
    return (F.when(today < call_from, F.lit("programar"))
            .when(today <= call_to, F.lit("llamar_ahora"))
            .otherwise(F.lit("llamar_ya")))


def call_window(base: Column, days: Column, margin: float | None, as_of: dt.date) -> tuple[Column, ...]:
    """(expected_return, call_from, call_to, state) for a base date and predicted days."""
    half = F.bround(F.lit(float(margin or 0.0)), 0).cast("int")
    expected = F.date_add(base, F.bround(days, 0).cast("int"))
    call_from = F.greatest(F.date_add(base, F.lit(1)), F.date_sub(expected, half))
    call_to = F.date_add(expected, half)
    return expected, call_from, call_to, call_state(call_from, call_to, as_of)


def call_plan(catalog: DataFrame, plans: DataFrame, cfg: Settings = DEFAULT,
              prediction: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Call window and state per vehicle; the earlier of plan days and predicted days wins.

    ``prediction`` defaults to the vehicle's own median gap (catalog plan days
    when it has none), the no-learning stand-in for the return-days model.
    ``keep`` names catalog columns carried into the result.
    """
    model_days = prediction if prediction is not None else F.coalesce(F.col("gap_median"), F.col("plan_days"))
    joined = with_maintenance(catalog, plans, cfg).withColumnRenamed("maintenance_days", "_plan")
    use_plan = F.col("_plan") < F.col("_model")
    staged = joined.select("*", model_days.alias("_model")).select(
        "*", F.when(use_plan, F.col("_plan")).otherwise(F.col("_model")).alias("days"),
        F.when(use_plan, F.lit("plan")).otherwise(F.lit("model")).alias("basis"))
    expected, call_from, call_to, state = call_window(F.col("last_closed_on"), F.col("days"), margin_days(cfg),
                                                      cfg.today())
    return staged.select("subject_id", "days", "basis", expected.alias("expected_return"),
                         call_from.alias("call_from"), call_to.alias("call_to"), state.alias("state"),
                         *[c for c in keep if c not in ("subject_id", "days", "basis")])


def iso(column: str) -> Column:
    return F.date_format(F.col(column), "yyyy-MM-dd")


def window_message(cfg: Settings = DEFAULT) -> Column:
    """The call instruction of a plan row, from its state and window."""
    today = F.lit(cfg.today())
    return (F.when(F.col("state") == "programar",
                      F.format_string("Llamar entre el %s y el %s. Faltan %d días para abrir la ventana.",
                                      iso("call_from"), iso("call_to"), F.date_diff(F.col("call_from"), today)))
               .when(F.col("state") == "llamar_ahora",
                     F.format_string("Está dentro de la ventana de llamada: llamar antes del %s (%d días restantes).",
                                     iso("call_to"), F.date_diff(F.col("call_to"), today)))
               .otherwise(F.format_string("Debió volver hacia el %s y la ventana cerró el %s: lleva %d días de "
                                          "atraso. Llamar ya.", iso("expected_return"), iso("call_to"),
                                          F.date_diff(today, F.col("call_to")))))


def advisor_message(plan: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The advisor's call instruction for each vehicle."""
    return plan.select("subject_id", "state", window_message(cfg).alias("message"))


def with_churn_alert(plan: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """``plan`` rows (with probability and last_closed_on) plus ``alert`` and ``message``.

    A vehicle that will probably not come back is called now, not when its window opens.
    """
    alert = F.coalesce(F.col("probability") >= F.lit(cfg.alert_threshold), F.lit(False))
    early = (F.col("state") == "programar") & F.col("alert")
    percent = F.format_string("Riesgo alto de fuga (%.0f%%): ", F.bround(100 * F.round("probability", 4), 0))
    at_delivery = F.format_string("no esperar a la ventana. Dejarle agendada la próxima cita al entregarle el carro "
                                  "(su ventana normal sería del %s al %s).", iso("call_from"), iso("call_to"))
    since_delivery = F.format_string("llamar ahora, no esperar a que abra la ventana el %s (ventana normal: del %s al %s).",
                                     iso("call_from"), iso("call_from"), iso("call_to"))
    urgent = F.concat(percent, F.when(F.lit(cfg.today()) <= F.col("last_closed_on"), at_delivery).otherwise(since_delivery))
    return plan.withColumn("alert", alert).withColumns({
        "message": F.when(early, urgent).otherwise(window_message(cfg)),
        "state": F.when(early, F.lit("llamar_ahora")).otherwise(F.col("state"))})


def date_explanation() -> Column:
    """Why the expected return is that day: the maintenance plan or the model, whichever comes first."""
    by_plan = F.format_string("Plan de mantenimiento: %s, antes que los %.0f días que estima el modelo por su historia.",
                              F.col("maintenance_reason"), F.bround("predicted_days", 0))
    by_model = F.format_string("Modelo predictivo: según su historia vuelve en %.0f días, antes de que le toque el "
                               "mantenimiento (%s).", F.bround("predicted_days", 0), F.col("maintenance_reason"))
    return F.when(F.col("basis") == "plan", by_plan).otherwise(by_model)


def service_summary(history: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Vehicles with history, data cut-off and the call-window margin."""
    margin = margin_days(cfg)
    return history.agg(F.count_distinct("subject_id").alias("n_subjects"),
                       F.max("opened_on").alias("data_cutoff")).select(
        "n_subjects", "data_cutoff",
        F.round(F.lit(margin).cast("double"), 1).alias("margin_days"))


def _scoring_sqls() -> dict[str, str]:
    from returnwise.operators.catalog import CATALOG_CTE_SQL, SLIM_HISTORY_SQL
    from returnwise.operators.history import features_sql
    as_of = "DATE '2026-01-15'"
    history = f"history AS ({SLIM_HISTORY_SQL})"
    intake = f"""
intake AS (
  SELECT intake_id, upper(regexp_replace(subject_id, '^\\s+|\\s+$', '', 'g')) AS subject_key,
         coalesce(opened_on, {as_of}) AS entry_on, coalesce(closed_on, opened_on, {as_of}) AS close_on, meter,
         payer_type AS given_payer, work_type AS given_work,
         coalesce(payer_type, 'Cliente') AS payer_type, coalesce(work_type, 'MECANICA') AS work_type
  FROM (SELECT DISTINCT ON (intake_id) * FROM visit_intakes)
),
last AS (
  SELECT subject_id,
         arg_max(visit_id, (opened_on, visit_id)) AS last_visit_id,
         max(opened_on) AS last_opened_on,
         arg_max(closed_on, (opened_on, visit_id)) AS last_closed_on,
         arg_max_null(meter, (opened_on, visit_id)) AS last_meter,
         arg_max_null(model_line, (opened_on, visit_id)) AS last_model_line,
         count(*) AS visit_total,
         arg_max(model_year, (opened_on, visit_id)) FILTER (WHERE model_year IS NOT NULL) AS model_year
  FROM history GROUP BY subject_id
),
checked AS (
  SELECT i.*, l.last_visit_id, l.last_opened_on, l.last_closed_on, l.last_meter, l.last_model_line,
         l.visit_total, l.model_year,
    CASE WHEN i.meter IS NULL OR i.meter < 0 OR i.meter >= 500000
              OR (i.given_payer IS NOT NULL AND i.given_payer NOT IN ('Cliente', 'Garantia', 'Seguros', 'Interno'))
              OR (i.given_work IS NOT NULL AND i.given_work NOT IN ('MECANICA', 'COLISION', 'MECANICA Y COLISION', 'OTRO'))
           THEN 'invalid_body'
         WHEN i.subject_key IS NULL OR l.subject_id IS NULL THEN 'unknown_subject'
         WHEN i.entry_on > {as_of} THEN 'future_entry'
         WHEN i.close_on < i.entry_on THEN 'close_before_entry'
         WHEN i.entry_on <= l.last_opened_on THEN 'entry_not_after_last'
         WHEN l.last_meter IS NOT NULL AND l.last_meter < 500000 AND l.last_meter > i.meter THEN 'meter_below_last'
    END AS error_reason
  FROM intake i LEFT JOIN last l ON l.subject_id = i.subject_key
)
"""
    validation = f"""
WITH {history}, {intake}
SELECT intake_id, subject_key, entry_on, close_on, meter, payer_type, work_type,
       CAST(CASE WHEN error_reason IS NULL THEN NULL
                 WHEN error_reason = 'unknown_subject' THEN 404
                 WHEN error_reason = 'entry_not_after_last' THEN 409
                 ELSE 422 END AS INTEGER) AS error_code,
       error_reason
FROM checked
"""
    lookup = f"""
WITH {history}, {intake}
SELECT intake_id, subject_key, last_visit_id IS NOT NULL AS found, last_visit_id, last_opened_on,
       last_closed_on, last_meter, visit_total, model_year
FROM checked
"""
    what_if_visits = f"""
WITH {history}, {intake},
ok AS (SELECT * FROM checked WHERE error_reason IS NULL)
SELECT ok.intake_id, h.subject_id, h.visit_id, h.opened_on, h.closed_on, h.meter, h.model_line, h.model_year,
       h.payer_type, h.work_type, h.is_onboarding
FROM ok JOIN history h ON h.subject_id = ok.subject_key
UNION ALL
SELECT intake_id, subject_key, 'INGRESO_NUEVO', entry_on, close_on, meter, last_model_line, model_year,
       payer_type, work_type, false
FROM ok
"""
    recompute = features_sql(what_if_visits, "intake_id, ") + """
SELECT intake_id, subject_id AS subject_key, payer_type, work_type,
       CASE WHEN meter < 500000 THEN meter END AS meter, age_years, stay_days, open_month, visit_no, gap_days,
       gap_units, gap_median, gap_max, rate, rate_median, days_to_10k, plan_days, gap_cycles, meter_cycles,
       is_own_sale, model_line, model_year, opened_on AS last_opened_on, closed_on AS last_closed_on,
       CAST(visit_total AS INTEGER) AS visit_total, visit_total >= 2 AS eligible
FROM features WHERE visit_id = 'INGRESO_NUEVO'
"""
    maintenance = CATALOG_CTE_SQL + """,
dm AS (
  SELECT c.subject_id, c.rate_median AS r, c.gap_median, c.plan_days AS cat_plan_days, c.last_closed_on,
         p.plan_days, p.plan_units, p.plan_name,
         c.rate_median IS NOT NULL AND c.rate_median > 0 AND p.plan_units / c.rate_median < p.plan_days AS by_distance
  FROM catalog c
  LEFT JOIN service_plans p
    ON (p.year_from IS NULL OR p.year_from <= coalesce(c.model_year, 2021))
   AND (p.year_to IS NULL OR coalesce(c.model_year, 2021) <= p.year_to)
),
maint AS (
  SELECT subject_id, gap_median, cat_plan_days, last_closed_on,
         CASE WHEN by_distance THEN plan_units / r ELSE CAST(plan_days AS DOUBLE) END AS days,
         CASE WHEN by_distance THEN 'distance' ELSE 'calendar' END AS basis,
         CASE WHEN by_distance
              THEN 'a ' || printf('%.1f', round_even(r, 1)) || ' km/día cumple '
                   || replace(format('{:,}', plan_units), ',', '.') || ' km en '
                   || printf('%.0f', round_even(plan_units / r, 0)) || ' días (plan ' || plan_name || ')'
              ELSE 'cumple ' || plan_days || ' días (plan ' || plan_name || ')' END AS reason
  FROM dm
)
"""
    plan = maintenance + f""",
pick AS (
  SELECT subject_id, last_closed_on,
         CASE WHEN days < coalesce(gap_median, cat_plan_days) THEN days ELSE coalesce(gap_median, cat_plan_days) END AS d,
         CASE WHEN days < coalesce(gap_median, cat_plan_days) THEN 'plan' ELSE 'model' END AS basis
  FROM maint
),
win AS (
  SELECT subject_id, d AS days, basis,
         CAST(last_closed_on + CAST(round_even(d, 0) AS INTEGER) AS DATE) AS expected_return,
         greatest(CAST(last_closed_on + 1 AS DATE),
                  CAST(last_closed_on + CAST(round_even(d, 0) AS INTEGER) - 98 AS DATE)) AS call_from,
         CAST(last_closed_on + CAST(round_even(d, 0) AS INTEGER) + 98 AS DATE) AS call_to
  FROM pick
),
planned AS (
  SELECT *, CASE WHEN {as_of} < call_from THEN 'programar' WHEN {as_of} <= call_to THEN 'llamar_ahora'
                 ELSE 'llamar_ya' END AS state
  FROM win
)
"""
    return {
        "intake_validation": validation,
        "intake_last_visit_lookup": lookup,
        "intake_recompute_features": recompute,
        "days_to_maintenance": maintenance + "SELECT subject_id, days, basis, reason FROM maint",
        "call_plan_from_plan_days": plan + """
SELECT subject_id, days, basis, expected_return, call_from, call_to, state FROM planned
""",
        "advisor_message": plan + f"""
SELECT subject_id, state,
  CASE state
    WHEN 'programar' THEN 'Llamar entre el ' || strftime(call_from, '%Y-%m-%d') || ' y el '
         || strftime(call_to, '%Y-%m-%d') || '. Faltan ' || datediff('day', {as_of}, call_from)
         || ' días para abrir la ventana.'
    WHEN 'llamar_ahora' THEN 'Está dentro de la ventana de llamada: llamar antes del '
         || strftime(call_to, '%Y-%m-%d') || ' (' || datediff('day', {as_of}, call_to) || ' días restantes).'
    ELSE 'Debió volver hacia el ' || strftime(expected_return, '%Y-%m-%d') || ' y la ventana cerró el '
         || strftime(call_to, '%Y-%m-%d') || ': lleva ' || datediff('day', call_to, {as_of})
         || ' días de atraso. Llamar ya.'
  END AS message
FROM planned
""",
        "service_summary": f"""
WITH {history}
SELECT count(DISTINCT subject_id) AS n_subjects, max(opened_on) AS data_cutoff, round(98.4, 1) AS margin_days
FROM history
""",
    }


_SQL = _scoring_sqls()
# Reference SQL (DuckDB) of the scoring jobs, scoring day 2026-01-15, margin 98.4 days.
INTAKE_VALIDATION_SQL = _SQL["intake_validation"]
INTAKE_LAST_VISIT_LOOKUP_SQL = _SQL["intake_last_visit_lookup"]
INTAKE_RECOMPUTE_FEATURES_SQL = _SQL["intake_recompute_features"]
DAYS_TO_MAINTENANCE_SQL = _SQL["days_to_maintenance"]
CALL_PLAN_FROM_PLAN_DAYS_SQL = _SQL["call_plan_from_plan_days"]
ADVISOR_MESSAGE_SQL = _SQL["advisor_message"]
SERVICE_SUMMARY_SQL = _SQL["service_summary"]


def score_intakes(validated: DataFrame, history: DataFrame, plans: DataFrame, cfg: Settings,
                  predict: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Scored record per intake: error, recomputed vehicle facts, return days, churn risk and call plan.

    ``predict`` adds ``predicted_days`` and ``probability`` to recomputed catalog rows (the fitted models).
    """
    rows = predict(recompute_with_intake(validated, history, plans, cfg)).withColumnRenamed("subject_key", "subject_id")
    plan = call_plan(rows, plans, cfg, prediction=F.col("predicted_days"), keep=(*rows.columns, "maintenance_reason"))
    scored = with_churn_alert(plan, cfg).select(
        "intake_id", "subject_id",
        F.struct("model_line", F.col("model_year").cast("int").alias("model_year"), F.col("age_years").alias("age"),
                 F.col("meter").alias("last_meter"), F.col("last_opened_on").alias("last_visit"),
                 (F.col("is_own_sale") == 1).alias("own_sale"), "visit_total", "gap_median",
                 F.col("rate_median").alias("rate")).alias("found"),
        F.round("days", 1).alias("predicted_days"),
        F.struct(F.round("probability", 4).alias("probability"), "alert").alias("churn_risk"),
        F.struct("state", "message", date_explanation().alias("explanation"), F.lit(cfg.today()).alias("reference_date"),
                 "expected_return", "call_from", "call_to", F.lit(margin_days(cfg)).cast("double").alias("margin_days"),
                 "basis").alias("call_plan"))
    errors = validated.where(F.col("error_code").isNotNull()).select(
        "intake_id", F.col("subject_key").alias("subject_id"), "error_code", "error_reason")
    ok = scored.select("*", F.lit(None).cast("int").alias("error_code"), F.lit(None).cast("string").alias("error_reason"))
    empty = {c: F.lit(None).cast(t) for c, t in ok.dtypes}
    failed = errors.select(
        "intake_id", "subject_id", *[empty[c].alias(c) for c in ("found", "predicted_days", "churn_risk", "call_plan")],
        "error_code", "error_reason")
    return ok.unionByName(failed)
