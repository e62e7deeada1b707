"""Run settings with their defaults, in one frozen dataclass."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    """Knobs of the research engine. Every operator takes its own arguments;
    this object only bundles the usual defaults for the end-to-end jobs."""

    # Minimum history before a ticker or sector is used.
    min_bars: int = 252
    min_sector_rows: int = 1000
    # Feature windows, in bars.
    atr_period: int = 14
    volume_window: int = 20
    spread_window: int = 20
    crash_window: int = 60
    # Labels.
    barrier_multiplier: float = 2.0
    barrier_horizon: int = 20
    option_horizon: int = 21
    option_premium_factor: float = 0.4
    option_gain: float = 1.5
    label_mode: str = "STANDARD"  # any other value selects the option label
    # Risk and orders.
    atr_stop_multiplier: float = 2.0
    max_risk_per_trade: float = 0.02
    limit_offset_atr: float = 0.1
    confidence_threshold: float = 0.5
    # Cross-validation.
    n_groups: int = 6
    test_groups: int = 2
    purge_days: int = 2
    # The tournament's labels look up to ``barrier_horizon`` bars ahead.
    tournament_purge_days: int = 30
    embargo_days: int = 5
    holdout_fraction: float = 0.8
    # Boosting rounds per cross-validation fold, for the feature-selection fit
    # and for final and live candidate fits. Kept small so a tournament of
    # 62 fits per sector finishes on one machine; raise them on a cluster.
    fold_rounds: int = 20
    selection_rounds: int = 20
    final_rounds: int = 30
    # Evaluation.
    periods_per_year: int = 252
    min_dsr: float = 0.95
    bootstrap_seed: int = 42
    # Sentiment request.
    scorer_model: str = "m-small"
    system_prompt: str = "Rate the sentiment from -1 to 1 as JSON."

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
