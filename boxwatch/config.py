"""Parameters of every job, with the firmware's and analyzer's values as defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta


@dataclass(frozen=True)
class ReportWindow:
    """Trailing window of a health report: ``as_of - days <= ts < as_of`` (UTC)."""

    as_of: datetime = datetime(2025, 10, 1)
    days: int = 14

    @property
    def start(self) -> datetime:
        return self.as_of - timedelta(days=self.days)

    @property
    def yesterday(self):
        return (self.as_of - timedelta(days=1)).date()


@dataclass(frozen=True)
class AlertRules:
    """Thresholds of the rule-based health alerts."""

    trend_rows: int = 7          # daily rows in the weight trend
    trend_min_rows: int = 3      # fewer rows give a null trend
    slope_g_per_row: float = -200.0 / 7
    drop_g: float = -200.0
    deposit_visits: int = 3
    deposit_low_g: float = 5.0
    deposit_high_g: float = 150.0
    daily_visits_high: int = 6
    daily_visits_low: int = 1
    long_visit_s: float = 600.0


@dataclass(frozen=True)
class AnomalyRules:
    """Z-score and isolation-forest settings."""

    z_threshold: float = 2.5
    z_min_rows: int = 5
    forest_contamination: float = 0.05
    forest_seed: int = 42
    forest_min_rows: int = 20
    forest_trees: int = 100
    forest_sample: int = 256


@dataclass(frozen=True)
class DetectorRules:
    """Five-state visit detector of the weight node."""

    ring_size: int = 20
    enter_net_g: float = 2000.0
    leave_net_g: float = 300.0
    confirm_s: float = 2.0
    exit_s: float = 3.0
    settle_s: float = 2.0
    packet_ttl_s: float = 10.0
    cam_min_conf: float = 0.6
    weight_match_conf: float = 0.85
    default_tolerance_g: float = 300.0
    long_visit_s: float = 600.0  # an animal in the box for longer raises an alert
    silence_s: float = 60.0      # unless the scale was silent for longer than this
    # The firmware pushes the entering sample into the ring before saving the
    # baseline, which lifts it by ~215 g and clamps ordinary deposits to 0;
    # True leaves that sample out.
    clean_baseline: bool = False


@dataclass(frozen=True)
class LiveRules:
    """Dashboard auto-zero and live buffer settings."""

    stable_rows: int = 6
    stable_max_std: float = 12.0
    blend: float = 0.12
    near_g: float = 120.0
    net_floor_g: float = 28.0
    buffer_rows: int = 60
    baseline_rows: int = 20
    throttle_ms: int = 500


@dataclass(frozen=True)
class MotionRules:
    """Camera-node cooldowns."""

    level_cooldown_s: float = 5.0
    edge_cooldown_s: float = 10.0
    burst_frames: int = 3
    burst_pause_s: int = 4       # 800 ms and the write time, twice for a lost photo, in whole seconds


@dataclass(frozen=True)
class CalibrationRules:
    """Load-cell calibration."""

    default_factor: float = 696.0
    saturated_high: int = 8388607
    saturated_low: int = -8388608


@dataclass(frozen=True)
class DatasetRules:
    """Classifier data-set checks."""

    min_per_class: int = 150
    max_imbalance: float = 2.0
    max_bytes: int = 5 * 1024 * 1024
    train_fraction: float = 0.8
    image_size: int = 96
    dark_mean: float = 32.0
    flat_std: float = 4.0
    pass_accuracy: float = 0.85
