"""Parameters of the pipeline, gathered in one frozen dataclass.

Values that define business rules (void status, storage and onboarding
text patterns, tie priorities, plan fallback year, thresholds) are stated
here once; every job takes a ``Settings`` so tests and other data sets can
change them without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Line cleaning: statuses that void a line (exact match), the text that
    # marks storage lines and the texts that mark a new-vehicle delivery.
    void_statuses: tuple[str, ...] = ("Anulado",)
    storage_pattern: str = "BODEGAJE"
    onboarding_patterns: tuple[str, ...] = ("ALISTAMIENTO", "VEHICULO NUEVO")
    # Model year used by the ERP as "unknown".
    year_sentinel: float = 1997.0

    # Tie-break order for the most frequent work type and payer type of a
    # visit; values not listed rank after these.
    work_type_priority: tuple[str, ...] = ("MECANICA Y COLISION", "COLISION", "MECANICA", "OTRO")
    payer_type_priority: tuple[str, ...] = ("Cliente", "Garantia", "Seguros", "Interno")

    # Odometer readings at or above this are implausible.
    max_meter: float = 500_000.0
    # Stay in the workshop is clipped to 0..stay_clip_days.
    stay_clip_days: int = 120
    # Day counts derived from a usage rate are capped here.
    max_plan_days: float = 3000.0
    # Distance unit of the "cycles" features and of days_to_10k.
    cycle_units: float = 10_000.0
    # A null model year takes the maintenance plan that covers this year.
    unknown_year_as: int = 2021

    # Churn: a vehicle that has not come back within the horizon has churned.
    churn_horizon_days: int = 365
    alert_threshold: float = 0.5
    min_visits_for_model: int = 2

    # Validation and model selection.
    seed: int = 42
    n_folds: int = 5
    test_share: float = 0.2
    classifier_order: tuple[str, ...] = ("RandomForest", "HistGradientBoosting", "ExtraTrees")
    forest_trees: int = 400
    forest_min_leaf: int = 5
    boosting_rounds: int = 300
    boosting_step: float = 0.06
    boosting_min_leaf: int = 20
    boosting_leaves: int = 31
    extra_trees: int = 400
    # Most labelled rows that a tree ensemble learns from, and most bins of an input.
    tree_max_rows: int = 100_000
    tree_bins: int = 255

    # Years that the churn model is tested on, each learnt from the visits before it.
    backtest_years: tuple[int, ...] = (2022, 2023, 2024)

    # Most visits of one vehicle that a task holds; longer histories are cut into pieces of this size.  None cuts none, which
    # suits reports that read no history column.
    history_piece: int | None = 500_000

    # Contract gates.
    date_shape_min_share: float = 0.90
    min_raw_rows: int = 20
    min_visits: int = 12
    min_dataset_rows: int = 30
    min_catalog_subjects: int = 40
    churn_rate_range: tuple[float, float] = (0.05, 0.60)
    min_year: int = 1950

    # Work lines extracted after this moment are the batch that the published catalog still lacks.
    catalog_until: dt.datetime = dt.datetime(2025, 12, 1)

    # Scoring service.
    slow_request_ms: float = 200.0
    recent_requests: int = 1000
    valid_payer_types: tuple[str, ...] = ("Cliente", "Garantia", "Seguros", "Interno")
    valid_work_types: tuple[str, ...] = ("MECANICA", "COLISION", "MECANICA Y COLISION", "OTRO")
    default_payer_type: str = "Cliente"
    default_work_type: str = "MECANICA"
    intake_visit_id: str = "INGRESO_NUEVO"
    operating_thresholds: tuple[float, ...] = (0.3, 0.4, 0.5, 0.6, 0.7)
    horizons: tuple[int, ...] = (180, 270, 365, 540, 730)

    # Approximate operators: rank error of quantile sketches, log2 of the
    # register count of distinct-count sketches (relative standard error
    # about 1.04 / sqrt(2^lg_k), 0.8 % at 14) and bins of the binned AUC.
    quantile_rank_error: float = 0.001
    distinct_lg_k: int = 14
    auc_bins: int = 200

    # Day the scoring treats as "today" (the published tables end here);
    # None means the current date.
    as_of: dt.date | None = dt.date(2026, 1, 15)
    # Half-width of the call window in days: the holdout mean absolute error
    # of the serving return-days model; a zero value falls back to the
    # cross-validated error, a missing one leaves the window without margin.
    call_margin_days: float | None = 98.4
    cv_margin_days: float | None = None

    def today(self) -> dt.date:
        return self.as_of or dt.date.today()


DEFAULT = Settings()

# Names of the model inputs, in the order the models see them.
NUMERIC_FEATURES: tuple[str, ...] = (
    "meter", "age_years", "stay_days", "open_month", "visit_no", "gap_days", "gap_units",
    "gap_median", "gap_max", "rate", "rate_median", "days_to_10k", "plan_days",
    "gap_cycles", "meter_cycles",
)
CATEGORICAL_FEATURES: tuple[str, ...] = ("payer_type", "work_type")
BINARY_FEATURES: tuple[str, ...] = ("is_own_sale",)
MODEL_FEATURES: tuple[str, ...] = CATEGORICAL_FEATURES + NUMERIC_FEATURES + BINARY_FEATURES
