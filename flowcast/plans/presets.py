"""The report presets: which series each report forecasts, and how.

A preset is data, not code: builder, row filters, catalog restriction,
grain, gate, mask, horizon and model priors. The run date and every
threshold are parameters of the job, never read from the clock.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Hourly profile: over 1,400 points, 24 steps ahead (p1-p9).
HOURLY = "hourly"
# Hourly profile with a 48-step horizon over tracked applications (p3, p10).
HOURLY48 = "hourly48"
# Daily peaks: over 60 days, 30 days ahead.
DAILY = "daily"
# Last 90 hourly points: 42 trained on, 48 ahead.
SHORT48 = "short48"

PROFILES = [HOURLY, HOURLY48, DAILY, SHORT48]

BUILDER_KEYS = {
    "rsp_by_target": ("source", "application", "target_address"),
    "rsp_by_app": ("source", "application"),
    "apps_by_source": ("source",),
    "users_by_app": ("source", "application"),
    "bw_by_target": ("source", "target_address"),
    "bw_by_target_app": ("source", "application", "target_address"),
    "users_by_location": ("location",),
    "bw_by_location": ("location",),
    "users_by_source": ("source",),
    "bw_by_source": ("source",),
    "bw_by_app": ("source", "application"),
}

# Builders that keep raw rows, so one series may repeat a time stamp.
RAW_BUILDERS = {"rsp_by_target", "bw_by_target_app"}


@dataclass(frozen=True)
class ReportSpec:
    report: str
    profile: str
    builder: str
    rsp: bool = False          # keep rows with measured response time
    bytes: bool = False        # keep rows with nonzero byte counts
    tracked: bool = False      # keep tracked applications only
    catalog: str | None = None  # 'keys', 'applications' or 'sources_top_targets'
    nonzero: str | None = None  # 'ne': drop zero/NULL aggregates; 'gt': keep positive ones
    mask: str | None = None     # 'median' or 'q75'
    mask_forecast: bool = True  # False: the mask applies to the backtest only
    limit: int = 1400
    delay: int = 24
    step: str = "hour"
    daily_peak: bool = False
    tail: int | None = None
    min_valid: int | None = None
    changepoint_prior: float = 0.2
    seasonality_prior: float = 10.0
    model: str = "trend"        # a model of operators.candidates

    @property
    def keys(self) -> tuple[str, ...]:
        return BUILDER_KEYS[self.builder]

    @property
    def raw(self) -> bool:
        return self.builder in RAW_BUILDERS and not self.daily_peak

    @property
    def ledger_name(self) -> str:
        suffix = {HOURLY: "hourly", HOURLY48: "48hrs_beta", DAILY: "daily", SHORT48: "48hrs"}[self.profile]
        return f"{self.report}_{suffix}"


_HOURLY = [
    ReportSpec("p1", HOURLY, "rsp_by_target", rsp=True, catalog="keys", mask="median"),
    ReportSpec("p2", HOURLY, "apps_by_source"),
    ReportSpec("p3", HOURLY, "users_by_app", catalog="applications"),
    ReportSpec("p4", HOURLY, "bw_by_target", rsp=True, catalog="sources_top_targets", nonzero="ne", mask="q75"),
    ReportSpec("p5", HOURLY, "bw_by_target_app", rsp=True, bytes=True, catalog="keys", mask="q75"),
    ReportSpec("p6", HOURLY, "users_by_location", mask="q75"),
    ReportSpec("p7", HOURLY, "bw_by_location", nonzero="gt", mask="q75"),
    ReportSpec("p8", HOURLY, "users_by_source"),
    ReportSpec("p9", HOURLY, "bw_by_source", nonzero="gt", mask="median", mask_forecast=False),
]

_HOURLY48 = [
    ReportSpec("p3", HOURLY48, "users_by_app", tracked=True, delay=48),
    ReportSpec("p10", HOURLY48, "bw_by_app", rsp=True, bytes=True, tracked=True, nonzero="ne",
               mask="q75", delay=48),
]

# Daily reports: builder, row filters, mask, (changepoint, seasonality) priors.
_DAILY_BASE = [
    ReportSpec("p1", DAILY, "rsp_by_app", tracked=True, mask="q75", min_valid=10,
               changepoint_prior=0.1, seasonality_prior=0.05),
    ReportSpec("p2", DAILY, "apps_by_source", changepoint_prior=0.03, seasonality_prior=0.2),
    ReportSpec("p3", DAILY, "users_by_app", tracked=True, changepoint_prior=0.03, seasonality_prior=0.2),
    ReportSpec("p6", DAILY, "users_by_location", tracked=True, mask="q75",
               changepoint_prior=0.03, seasonality_prior=0.2),
    ReportSpec("p7", DAILY, "bw_by_location", rsp=True, bytes=True, tracked=True, nonzero="ne",
               mask="median", changepoint_prior=0.1, seasonality_prior=0.05),
    ReportSpec("p8", DAILY, "users_by_source", tracked=True, changepoint_prior=0.03, seasonality_prior=0.2),
    ReportSpec("p9", DAILY, "bw_by_source", rsp=True, bytes=True, tracked=True, nonzero="ne",
               mask="median", changepoint_prior=0.1, seasonality_prior=0.05),
    ReportSpec("p10", DAILY, "bw_by_app", rsp=True, bytes=True, tracked=True, nonzero="ne",
               mask="q75", changepoint_prior=0.1, seasonality_prior=0.05),
]

_DAILY = [replace(s, limit=60, delay=30, step="day", daily_peak=True) for s in _DAILY_BASE]

_SHORT48 = [replace(s, profile=SHORT48, limit=60, delay=48, step="hour", tail=90, model="blend",
                    changepoint_prior=(0.2 if s.report == "p2" else s.changepoint_prior))
            for s in _DAILY_BASE]

PRESETS: list[ReportSpec] = _HOURLY + _HOURLY48 + _DAILY + _SHORT48


def presets(profile: str | None = None, reports: list[str] | None = None) -> list[ReportSpec]:
    """Presets of one profile (or all), optionally restricted to some reports."""
    out = [s for s in PRESETS if profile is None or s.profile == profile]
    if reports:
        wanted = set(reports)
        out = [s for s in out if s.report in wanted]
    return out


def preset(report: str, profile: str) -> ReportSpec:
    for s in PRESETS:
        if s.report == report and s.profile == profile:
            return s
    raise KeyError(f"no preset {report}/{profile}")


def fit_settings(specs: list[ReportSpec], model: str | None = None) -> dict[tuple[str, str], tuple[str, float, float]]:
    """What each preset's fits need: its model, or ``model`` for all of them, and its priors."""
    return {(s.report, s.profile): (model or s.model, s.changepoint_prior, s.seasonality_prior) for s in specs}
