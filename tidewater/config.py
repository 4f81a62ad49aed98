"""Parameters of the signal, gate, allocation and performance steps.

The defaults are those of the daily allocator this engine rebuilds: a 20/60/120-row
momentum blended 0.8/0.2 with carry, a 21-row label horizon with a 0.01 hurdle, a
63-row volatility estimate, an inverse-volatility base tilted 0.7 toward gated
signals, a -0.10 regime threshold, a 0.35 default cap, a 0.01 cash floor and
20,000 of starting capital.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BacktestConfig:
    # price scan
    start: str = "2007-01-01"
    # momentum: rolling Sharpe windows, z-score lookback
    windows: tuple[int, ...] = (20, 60, 120)
    z_lookback: int = 252
    # blend
    w_mom: float = 0.8
    w_carry: float = 0.2
    # labels
    horizon: int = 21
    hurdle: float = 0.01
    # volatility
    vol_lookback: int = 63
    annualization: int = 252
    eps: float = 1e-8
    # gate overlay
    alpha: float = 0.7
    # probability to multiplier
    prob_low: float = 0.45
    prob_high: float = 0.55
    mult_min: float = 0.3
    mult_max: float = 1.5
    # regime
    regime_threshold: float = -0.10
    # constraints
    default_cap: float = 0.35
    cash_floor: float = 0.01
    leverage_tolerance: float = 1e-12
    # performance
    capital: float = 20000.0
    return_floor: float = -0.99
    # gate fit
    l1_penalty: float = 0.5
    l2_penalty: float = 0.25
    n_folds: int = 5
    min_class_rows: int = 5
    max_newton_steps: int = 60
    # largest last step, relative to the parameters
    newton_tolerance: float = 1e-10

    def with_(self, **changes) -> "BacktestConfig":
        return replace(self, **changes)


DEFAULT = BacktestConfig()
